"""Compression quality, language, toxicity: counts against plain Python, and accuracy on held-out rows."""

from __future__ import annotations

import random
from collections import Counter

import pytest
import zstandard
from pyspark.sql import functions as F

from geostream.llm import compression, language, toxicity

DOCS = "doc_id bigint, text string, kept string, verdict string"  # columns that clash with the operators' own


def prose(seed: int, n: int) -> str:
    """Text made up for the tests: random words with sentence ends."""
    r = random.Random(seed)
    words = ["".join(r.choice("ta ri son el um pre co d ing the an ver ge sch ou br ly st on qu ar men ti ble f w ock ish ra no".split()) for _ in range(r.randint(1, 4))) for _ in range(n)]
    return " ".join(w + "." * (i % 9 == 8) for i, w in enumerate(words))


def plain_counts(text: str) -> tuple:
    words = [w for w in text.replace("\x0b", " ").replace("\x0c", " ").replace("\t", " ").replace("\r", " ").replace("\n", " ").split(" ") if w]
    windows = Counter(zip(words, words[1:], words[2:]))
    covered = {i + k for i in range(len(words) - 2) for k in range(3) if windows[tuple(words[i : i + 3])] > 1}
    seen, repeated = set(), 0
    for line in text.split("\n"):
        if line.strip(" \t\r\x0b\x0c"):
            repeated += line in seen
            seen.add(line)
    return len(words), sum(map(len, words)), sum(c in "#*$%&|<>" for c in text), repeated, len(covered)


@pytest.mark.parametrize(
    "text",
    ["", " \n ", "a", "a b c", "a b c a b c", "x x x x x", "über naïve été 日本", "l\nl\n\nl\n m", "a|b <c> #%&\tz\x0bz\x0cz", prose(1, 400), prose(2, 30) + "\n" + prose(2, 30)],
)
def test_counts_match_plain_python(text):
    row = compression.measure(text.encode(), zstandard.ZstdCompressor().compress, compression.PROSE_BANDS, 4096, 0.25)
    assert row[:5] == plain_counts(text)
    assert row[5] == (row[0] < 50 or 100 * row[4] > 50 * row[0])


def test_window_numbers_beyond_64_bits():
    words = [b"w%d" % (i % 1_050_000) for i in range(2_100_000)]
    assert compression.repeated_words(words) == len(words)


def test_repetitive_and_random_texts_go_and_columns_stay(spark):
    r = random.Random(5)
    noise = " ".join("".join(chr(r.randrange(0x4E00, 0x9FFF)) for _ in range(8)) for _ in range(3_000))
    near_repeats = " ".join(f"{prose(3, 12)} {i}" for i in range(400))
    half_junk = prose(4, 3_000) + " " + " ".join(f"{i} spam" for i in range(6_000))
    rows = [(1, prose(1, 600)), (2, noise), (3, near_repeats), (4, half_junk), (5, None), (6, ""), (7, prose(1, 600)), (None, prose(9, 80))]
    df = spark.createDataFrame([(i, t, "a", None) for i, t in rows], DOCS)
    kept = compression.drop_badly_compressing(df)
    assert kept.columns == df.columns
    assert sorted(r["doc_id"] or 0 for r in kept.collect()) == [0, 1, 7]
    assert compression.drop_badly_compressing(df.limit(0)).count() == 0


def test_hash_lists_and_symbol_noise_go(spark, data_root):
    """Hashes and symbols made up for the test, among documents; the bands for any corpus let them pass."""
    r = random.Random(3)
    hashes = ["\n".join(f"{r.getrandbits(256):064x}" for _ in range(n)) for n in (70, 100, 400, 2_000)]
    noise = [" ".join("".join(r.choice("#*$%") for _ in range(8)) for _ in range(n)) for n in (600, 800)]
    junk = spark.createDataFrame([(-1 - i, t) for i, t in enumerate(hashes + noise)], "doc_id bigint, text string")
    assert junk.select(compression.compression_quality(F.col("text")).alias("q")).where("q.kept").count() == 6
    docs = spark.read.parquet(f"{data_root}/sf0.1/documents.parquet").select("doc_id", "text")
    kept = compression.drop_badly_compressing(docs.union(junk)).agg(F.count_if(F.col("doc_id") < 0), F.count_if(F.col("doc_id") >= 0)).first()
    assert kept[0] == 0 and kept[1] > 0.8 * docs.count()


def test_languages_on_held_out_documents(spark, medium_dir):
    found = language.document_languages(spark, medium_dir).where("held_out").join(spark.read.parquet(f"{medium_dir}/documents.parquet").select("doc_id", "lang"), "doc_id")
    right = found.where("lang_pred != 'und'").agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("double"))).first()[0]
    assert right > 0.95


def test_odd_texts_have_a_language_or_none(spark):
    df = spark.createDataFrame([(i, t, lang) for i, (t, lang) in enumerate([("der die das und", "de"), ("the and of that", "en"), (None, "en"), ("the", None), ("", "en"), ("123 %%", "de")])], "doc_id bigint, text string, lang string")
    profiles = language.language_profiles(df)
    assert sorted(profiles) == ["de", "en"]
    asked = spark.createDataFrame([(None,), ("",), ("12 !?",), ("das und die",), ("THE OF",), ("日本",), ("the " * 50_000,)], "text string")
    got = [tuple(r["p"]) for r in asked.select(language.identify_language(F.col("text"), profiles).alias("p")).collect()]
    assert [g[0] for g in got] == ["und", "und", "und", "de", "en", "de", "en"]  # nothing known: the first by name
    assert all(0 <= g[1] <= 1 for g in got)
    assert asked.select(language.identify_language(F.col("text"), {}).alias("p")).where("p.lang != 'und'").count() == 0


def test_clauses_weigh_words_by_what_stands_around_them():
    lexicon, grammar = toxicity.Lexicon({"fool": 2.0, "dolt*": 1.0}), toxicity.clause_grammar()
    score = lambda t: sum(toxicity.clause_scores(t, lexicon, grammar))
    assert score("what a fool") == 2.0
    assert score("you are a fool") == 3.0
    assert score("you. what a fool") == 2.0  # another clause
    assert score("she is not a fool") < 2.0
    assert score("someone called it a fool") == 1.0
    assert score("doltish") == 1.0
    assert score("i will kill time") < score("i will kill you") == score("you i will kill")
    assert score("") == score("kind words") == 0.0


def test_toxicity_on_held_out_rows_built_here(spark):
    """Rows made up for the test: toxic ones carry one of three invented insults."""
    r = random.Random(1)
    rows = [(i, prose(i, 60) + (f" {r.choice(['grubnik', 'zarpo', 'flumwit'])} " if i % 4 == 0 else " ") + prose(i + 9_000, 20), int(i % 4 == 0)) for i in range(600)]
    df = spark.createDataFrame([*rows, (None, None, None), (9_999, "x", None)], "doc_id bigint, text string, toxic int")
    model = toxicity.learn_toxicity(df.where("doc_id < 400"), df)
    scored = df.where("doc_id >= 400 AND toxic IS NOT NULL").select("toxic", toxicity.toxicity(F.col("text"), model).alias("s")).collect()
    assert all((r["s"] >= 0.5) == bool(r["toxic"]) for r in scored)
    odd = spark.createDataFrame([(None,), ("",)], "text string").select(toxicity.toxicity(F.col("text"), model).alias("s")).collect()
    assert all(0 <= r["s"] < 0.5 for r in odd)
    assert toxicity.learn_toxicity(df.limit(0), df.limit(0)).weights == {}


def test_composed_grammar_equals_its_parts_in_turn():
    r, parts, whole = random.Random(2), toxicity.clause_parts(), toxicity.clause_grammar()
    for _ in range(300):
        kinds = [r.choice(toxicity.CLASSES) for _ in range(r.randint(1, 25))]
        states, state = [0] * len(parts), 0
        for kind in kinds:
            want = 1.0
            for i, part in enumerate(parts):
                states[i], factor = part.arcs[states[i]][kind]
                want *= factor
            state, got = whole.arcs[state][kind]
            assert got == pytest.approx(want)


def test_threats_count_in_any_form_and_with_the_target_on_either_side():
    """Threats made up for the test."""
    lexicon, grammar = toxicity.Lexicon({"stabb*": 3.0, "kil": 9.0}), toxicity.clause_grammar()
    score = lambda t: sum(toxicity.clause_scores(t, lexicon, grammar))
    assert score("I killed you") == score("I will kill you") == score("you I will kill") == 2.0
    assert score("ich töte dich") == score("je te tue") == 2.0
    assert score("they stabbed him") == 6.0  # a learned weight above the usual one
    assert score("he said he killed her") < score("he killed her")
    assert score("a skilled worker") == 0 and score("killing time") == 0.2


def test_words_are_read_like_a_table_of_words_and_stems():
    r = random.Random(4)
    known = {"".join(r.choice("ab") for _ in range(r.randint(1, 4))) + r.choice(["", "*"]): i + 1.0 for i in range(20)}
    words = toxicity.WordTransducer()
    for w, x in known.items():
        words.add(w, toxicity.INSULT, x)
    for _ in range(500):
        w = "".join(r.choice("ab") for _ in range(r.randint(1, 7)))
        stems = (known[w[:n] + "*"] for n in range(len(w), 0, -1) if w[:n] + "*" in known)
        assert words.read(w)[1] == known.get(w, next(stems, 0.0))


def test_bands_change_little_with_one_text(spark):
    texts = [(prose(i, 120),) for i in range(130)]
    before, after = (compression.corpus_bands(spark.createDataFrame(texts[:n], "text string")) for n in (98, 130))
    for (start, low, high), (_, more, less) in zip(before, after):
        assert abs(low - more) < 0.15 and abs(high - less) < 0.3, start
