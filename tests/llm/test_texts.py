import base64
import random
import re
import time

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from salesflow.llm import language_id, mixing, secret_spans
from salesflow.llm import one_permutation as opm
from tests.llm.conftest import prose


def test_languages_are_told_apart_on_held_out_texts(spark):
    rng = random.Random(4)
    syllables = {"aa": "tha ing ower ly est".split(), "bb": "que ción ado ñe los".split(), "cc": "ung ich sch über keit".split()}
    rows = [(i, " ".join("".join(rng.choices(s, k=3)) for _ in range(30)), lang)
            for i, (lang, s) in enumerate(list(syllables.items()) * 80)]
    docs = spark.createDataFrame(rows + [(900, None, "aa"), (901, "12 !?", "bb"), (902, "", None)], "doc_id long, text string, lang string")
    test = language_id.held_out(F.col("doc_id"))
    model = language_id.fit(docs.where(~test))
    found = {r.doc_id: r for r in language_id.identify(docs, model).collect()}
    held = [r.doc_id for r in docs.where(test).collect() if r.doc_id < 900]
    assert len(held) > 20 and all(found[i].lang_pred == rows[i][2] for i in held)
    assert all(0 <= r.score <= 1 for r in found.values())
    assert [found[i].lang_pred for i in (900, 901, 902)] == ["und"] * 3
    assert (model.weights == 0).mean() > 0.5
    assert language_id.keep_identified(docs, model).count() == len(rows)
    assert language_id.fit(docs.limit(0)).predict("text") == ("und", 0.0)


def test_secrets_of_known_shape_and_new_ones():
    # all credentials here are made up for the test
    finder = secret_spans.SecretFinder()
    key = "q7Rk2Zp9XvB4tLm8Wc3Ny6Hd"
    text = f"é password: hunter22 then AKIA{'A1' * 8} and {'0a' * 13}; Bearer {key} ok"
    found = [(secret_spans.KINDS[k], text[a:b]) for a, k, b in finder.spans(text)]
    assert found == [("assign", "password: hunter22"), ("access", "AKIA" + "A1" * 8), ("hex", "0a" * 13), ("novel", key)]
    assert finder.spans("token = abc, AKIA123, deadbeef; auth application/json-v1 user_password_id1") == []
    assert finder.spans("paſſword=abcdefgh") == finder.spans(None) == finder.spans("") == []


def test_an_unlabelled_corpus_keeps_its_texts(spark):
    rows = [(i, prose(i, 20), None) for i in range(30)] + [(30, "12 !?", None), (31, None, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    assert language_id.keep_identified(docs, language_id.fit(docs)).count() == 30


def test_long_texts_full_of_sensitive_words_take_no_longer_than_their_length():
    finder = secret_spans.SecretFinder()
    keys = [random.Random(i).randbytes(9).hex() for i in range(20_000)]  # made up
    text = "".join(f"token: {k} ok\n" for k in keys) + "token_" * 200_000
    started = time.process_time()
    assert len(finder.spans(text)) == len(keys)
    assert time.process_time() - started < 30


def test_planted_secrets_are_found_and_prose_is_left_alone(spark, docs, nothing):
    rng, signs = random.Random(6), "abcdefghijkmnpqrstuvwxyzABCDEFGHJKLMNPQRSTUVWXYZ23456789!#$%&*+-_"
    planted = ["".join(rng.choices(signs, k=rng.randrange(14, 40))) for _ in range(200)]  # made up
    rows = [(i, f"{prose(i, 40)} the {rng.choice(['auth', 'secret', 'private'])} key is {s} {prose(i + 500, 40)}") for i, s in enumerate(planted)]
    rows += [(1000 + i, f"{prose(i, 40)} the secret token of the {prose(i + 900, 40)}") for i in range(200)]
    found = {r.doc_id: r.found for r in secret_spans.find_secrets(spark.createDataFrame(rows, "doc_id int, text string")).collect()}
    caught = sum(any(s[1][x.start:x.end].strip("-_!#$%&*+") in p and x.end - x.start > 8 for x in found[i]) for i, (p, s) in enumerate(zip(planted, rows)))
    assert caught / len(planted) > 0.95
    assert sum(len(found[1000 + i]) for i in range(200)) <= 10
    assert secret_spans.find_secrets(docs).count() == docs.count()
    assert secret_spans.find_secrets(nothing).isEmpty()


def test_copies_of_a_text_are_one_example(spark, monkeypatch):
    rows = [(prose(i, 20), "en") for i in range(30)] + [(prose(0, 20), "en")] * 200 + [("le mot", "fr")]
    fitted = []
    monkeypatch.setattr(language_id, "fit_weights", lambda model, examples: fitted.extend(examples))
    language_id.fit(spark.createDataFrame(rows, "text string, lang string"))
    assert len(fitted) == 31


@pytest.mark.parametrize("before, secret, after", [  # all made up
    ("passphrase: ", "Tr0ub4dor&3-horse!", ""), ("password: ", "x9$kLm2#Qw8!zT", " is set"), ("the token is ", "9f8Gh2Lk", "."),
    ('connect("', "q7Rk2Zp9XvB4tLm8Wc3Ny6Hd", '"), // auth token'), ("run with --auth_token=", "pX7!qz&Lw", " now")])
def test_secrets_of_any_characters_on_both_sides(before, secret, after):
    text = before + secret + after
    assert [text[a:b] for a, _, b in secret_spans.SecretFinder().spans(text)] == [secret]


def test_ordinary_words_near_sensitive_ones_are_none():
    text = "Authentication is necessary: the private configuration of this available token, quietly, names application/json-v1."
    assert secret_spans.SecretFinder().spans(text) == []


def test_a_long_key_is_reported_to_its_end():
    key = base64.b64encode(random.Random(1).randbytes(1200)).decode()  # made up
    text = f"private_key = {key} and more"
    assert secret_spans.SecretFinder().spans(text) == [(14, 3, 14 + len(key))]


def test_a_repeated_string_is_not_novel():
    finder, key = secret_spans.SecretFinder(), "q7Rk2Zp9XvB4tLm8Wc3Ny6Hd"  # made up
    assert finder.marginal_bytes("auth ", key) > 20 > 8 > finder.marginal_bytes(f"see {key} auth ", key)


def shingles(text):
    words = re.split(r"[ \t-\r]+", (text or "").strip(" \t\n\r\x0b\f"))
    return {tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))} if words != [""] else set()


def test_fingerprints_estimate_the_overlap(spark):
    base = prose(1, 400)
    texts = [base, base, " ".join(base.split()[:300]), prose(2, 400), "a b", "a c", "a b", "", None, prose(3, 20)]
    frame = spark.createDataFrame(list(enumerate(texts)), "i long, text string").select("i", opm.fingerprint(F.col("text")).alias("p"))
    pairs = frame.alias("a").crossJoin(frame.alias("b")).select(
        F.col("a.i"), F.col("b.i"), opm.likeness(F.col("a.p"), F.col("b.p")), F.col("a.p") == F.col("b.p")).collect()
    for i, j, near, same in pairs:
        a, b = shingles(texts[i]), shingles(texts[j])
        assert abs(near - (len(a & b) / len(a | b) if a | b else 1.0)) < 0.15
        assert same == (a == b)


def test_raking_meets_all_margins(spark):
    cells = spark.createDataFrame([("a", "x", "t", 100.0), ("a", "y", "t", 300.0), ("b", "x", "u", 500.0), ("b", "y", "t", 50.0)],
                                  "source string, lang string, topic string, tokens double")
    targets = {"source": {"a": 0.5, "b": 0.5}, "lang": {"x": 0.6, "y": 0.4}}
    tables = {m: spark.createDataFrame(list(t.items()), f"{m} string, target double") for m, t in targets.items()}
    raked = mixing.rake(cells, tables).collect()
    total = sum(r.tokens * r.factor for r in raked)
    for margin, shares in targets.items():
        for name, share in shares.items():
            assert abs(sum(r.tokens * r.factor for r in raked if r[margin] == name) / total - share) < 0.01


def test_a_rare_source_does_not_thin_out_the_others(spark):
    rows = [(i, "word " * 100, "en" if i % 4 else "fr", "ab"[i % 2]) for i in range(400)] + [(400, "word", "en", "rare")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string")
    rates = {(r.source, r.lang): r.rate for r in mixing.sampling_rates(docs).collect()}
    assert rates["rare", "en"] > 0.99 and min(rates.values()) > 0.7
    kept = {r.lang: r.t for r in mixing.sampling_rates(docs, tokens=8000.0).groupBy("lang").agg(
        F.sum(F.col("tokens") * F.col("rate")).alias("t")).collect()}
    assert abs(sum(kept.values()) - 8000) < 80
    assert abs(kept["en"] / kept["fr"] - 3 ** 0.7) < 0.05


def test_mixing_odd_rows(docs, nothing):
    report = mixing.mixing_report(docs)
    assert report.count() == docs.count()
    assert report.where("rate < 0 or rate > 1").isEmpty()
    mixed = mixing.mix_to_targets(docs)
    assert mixed.columns == docs.columns
    assert mixed.count() == report.where("sampled").count() > 0
    assert mixing.mix_to_targets(nothing).count() == 0


def test_mixing_a_corpus_without_words(spark):
    docs = spark.createDataFrame([(1, None, "en", "a"), (2, "", "en", "b"), (3, " \n", None, None)], "doc_id long, text string, lang string, source string")
    assert [(r.rate, r.sampled) for r in mixing.mixing_report(docs).collect()] == [(0.0, False)] * 3
    assert mixing.mix_to_targets(docs).isEmpty()


@pytest.mark.parametrize("empty", [False, True])
def test_every_stage_takes_odd_and_empty_tables(spark, docs, nothing, empty):
    at = nothing if empty else docs
    for _, stage in corpus_pipeline.STAGES[:-1]:
        out = stage(spark, at, "")
        assert out.columns == docs.columns
        assert (out.count() > 0) != empty
    assert corpus_pipeline.STAGES[-1][1](spark, at, "").isEmpty() == empty
