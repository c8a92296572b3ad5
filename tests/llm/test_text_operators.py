"""Corpus operators against plain Python on small rows. All texts are made up for the tests."""

import os
import random
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from petaline.llm import (
    chat_format,
    fingerprints,
    language_id,
    line_dedup,
    mixing,
    near_dedup,
    packing,
    quality_model,
    quality_rules,
    sharding,
    word_hashes,
)

DOCS = "doc_id bigint, text string, source string, size int, row string"


def some_text(seed, words=60):
    rng = random.Random(seed)
    return " ".join("".join(rng.choice("abcdefgh") for _ in range(rng.randint(2, 7))) for _ in range(words))


@pytest.fixture(scope="module")
def docs(spark):
    """Odd rows: nulls, empty and repeated texts, a repeated row, a long text, and columns named as the operators' own."""
    texts = [some_text(1), some_text(1), some_text(2), None, "", " \t\n", "one", some_text(3, 5000), some_text(4) + "\n" + some_text(5)]
    rows = [(k, t, ("a", "b", None)[k % 3], 7, "x") for k, t in enumerate(texts)]
    return spark.createDataFrame([*rows, rows[2], (None, some_text(9), "a", 1, "y")], DOCS)


def test_word_and_shingle_hashes_follow_words():
    texts = ["a b  c\n d e f", None, "", "a b c d e", "f", "x" * 700000 + " a", "é f"]
    hashes, counts = word_hashes.hash_words(pa.array(texts))
    assert counts.tolist() == [len((t or "").split()) for t in texts]
    known = {}
    for word, h in zip([w for t in texts for w in (t or "").split()], hashes.tolist()):
        assert known.setdefault(word, h) == h
    assert len(set(known.values())) == len(known)
    shingles, runs = word_hashes.hash_shingles(hashes, counts)
    assert runs.tolist() == [2, 0, 0, 1, 1, 1, 1]
    assert shingles[0] == shingles[2] and len(set(shingles.tolist())) == 5


def test_quality_rules_match_a_plain_count(spark, docs):
    window = " ".join("abcdefgh")
    extra = spark.createDataFrame([(100, f"{window} x {window}\nsame\nsame\n$$ #", "a", 0, "")], DOCS)
    for row in quality_rules.ledger(docs.unionByName(extra)).join(docs.unionByName(extra).dropDuplicates(["doc_id"]).select("doc_id", "text"), "doc_id").collect():
        words = (row.text or "").split()
        grams = [tuple(words[i : i + 8]) for i in range(len(words) - 7)]
        times = Counter(grams)
        covered = {i + k for i, g in enumerate(grams) if times[g] > 1 for k in range(8)}
        lines = [line for line in (row.text or "").split("\n") if line.split()]
        assert (row.n_words, row.n_repeat_words) == (len(words), len(covered))
        assert row.word_chars == sum(map(len, words))
        assert row.n_symbols == sum(c in "#*$%&|<>" for c in row.text or "")
        assert row.n_dup_lines == len(lines) - len(set(lines))


def test_ablations_count_what_one_rule_costs(spark):
    rows = spark.createDataFrame([(0,), (1,), (1,), (3,), (4,)], "failed_rules bigint")
    found = {r.rule: (r.failed, r.only_this) for r in quality_rules.ablations(rows, 2).collect()}
    assert found["few_words"] == (3, 2) and found["repeated_windows"] == (1, 0) and found["symbols"] == (1, 1)


def test_mix_reaches_targets_within_limits(spark):
    rows = [(k, some_text(k, 10 + k % 50), "abc"[min(k % 10, 2)], 0, "") for k in range(600)]
    mixed = mixing.mix(spark.createDataFrame(rows, DOCS), (50.0, 2.0, 1.0)).select("row.source", "size", "source_size", "target", "copies").toPandas()
    total = mixed["size"].sum()
    for source, part in mixed.groupby("source"):
        taken = (part["size"] * part["copies"]).sum()
        assert abs(taken - part.target.iloc[0]) <= 0.02 * part.target.iloc[0]
        assert part.copies.max() <= 3
        assert part.target.iloc[0] <= 3 * part.source_size.iloc[0]
    assert mixed.groupby("source").target.first().sum() == pytest.approx(total)


def test_mix_of_few_documents_is_the_best_choice(spark):
    rng = random.Random(3)
    rows = [(k, " ".join(["w"] * rng.choice([3, 40, 170, 900])) + " w" * rng.randint(0, 9), f"s{k % 12:02}", 0, "") for k in range(120)]
    mixed = mixing.mix(spark.createDataFrame(rows, DOCS), (5.0, 2.0, 1.0)).select("row.source", "size", "source_size", "target", "copies").toPandas()
    for _, part in mixed.groupby("source"):
        target, whole = part.target.iloc[0], int(part.target.iloc[0] // part.source_size.iloc[0])
        sums = {0}
        for size in part["size"]:
            sums |= {s + size for s in sums}
        best = min(abs(whole * part.source_size.iloc[0] + s - target) for s in sums)
        assert abs((part["size"] * part.copies).sum() - target) <= best + 1


def test_sizes_chosen_one_by_one_come_nearest():
    rng = random.Random(5)
    for _ in range(200):
        sizes, goal = [rng.randint(0, 60) for _ in range(rng.randint(0, 9))], rng.uniform(0, 200)
        sums = {0}
        for size in sizes:
            sums |= {s + size for s in sums}
        chosen = mixing.closest_subset(sizes, goal)
        assert abs(sum(sizes[k] for k in chosen) - goal) <= min(abs(s - goal) for s in sums) + 1
    assert mixing.closest_subset([10**12, 3 * 10**12], 3.1e12) == [1]


def test_mix_takes_odd_and_no_rows(docs):
    mixed = mixing.mix(docs, (1.0,))
    assert mixed.count() == docs.count()
    assert mixing.mixed_documents(mixed).columns == docs.columns
    assert mixing.mix(docs.limit(0), (1.0,)).count() == 0


def test_shards_are_even_and_stable(docs):
    names = [f"s{k}" for k in range(10)]
    before, after = sharding.lookup_table(names, 10007), sharding.lookup_table(names[:-1], 10007)
    assert np.ptp(np.bincount(before)) <= 1
    assert ((before != after) & (before != 9)).mean() < 0.1
    assert sharding.assign_shards(docs, names, slots=101).count() == docs.count()


def test_longest_conversations_stay(spark):
    turns = [("user", "hi"), ("assistant", "hello"), ("user", "bye")]
    rows = [(c, t, *turns[t]) for c, n in ((1, 1), (2, 3), (3, 3), (4, 2)) for t in range(n)]
    rows += [(5, 0, "user", "other"), (6, 0, None, None), (2, 1, "assistant", "hello")]
    table = spark.createDataFrame(rows, "conv_id bigint, turn bigint, role string, text string")
    for block in (1024, 2):
        parts = sorted(chat_format.format_conversations(table, block).collect(), key=lambda r: (r.conv_id, r.part))
        found = {c: "".join(r.text for r in parts if r.conv_id == c) for c in {r.conv_id for r in parts}}
        assert set(found) == {2, 5, 6}
        assert found[2] == "".join(f"<|im_start|>{r}\n{t}<|im_end|>\n" for r, t in turns)


def test_turns_without_numbers_are_dealt_over_parts(spark):
    """The turns are made up: one conversation has no numbers, another has one number for all."""
    rows = [(c, t, "user", f"turn {k:03d}") for c, t in ((1, None), (2, 5), (None, None)) for k in range(50 + (c or 0))]
    table = spark.createDataFrame(rows, "conv_id bigint, turn bigint, role string, text string").repartition(7)
    parts = sorted(chat_format.format_conversations(table, 8).collect(), key=lambda r: r.part)
    assert [(r.conv_id, r.part, r.n_turns) for r in parts] == [(2, k, min(8, 52 - 8 * k)) for k in range(7)]
    assert "".join(r.text for r in parts) == "".join(f"<|im_start|>user\nturn {k:03d}<|im_end|>\n" for k in range(52))


def test_changed_paragraphs_are_recovered(spark):
    rng = random.Random(5)
    pairs = []
    for k in range(40):
        old = [f"line {rng.random()}" for _ in range(rng.choice([0, 1, 5, 300]))]
        new = [line for line in old if rng.random() < 0.8] + [f"new {rng.random()}" for _ in range(rng.choice([0, 2, 40]))]
        pairs.append((k, "\n".join(old), "\n".join(new)))
    table = spark.createDataFrame(pairs, "k int, o string, n string")
    digests = table.select("k", fingerprints.paragraph_digests(F.col("o")).alias("old"), fingerprints.paragraph_digests(F.col("n")).alias("new"))
    found = Counter((r.k, r.digest, r.n) for r in fingerprints.changed_paragraphs(digests, ["k"]).collect())
    want = Counter()
    for r in digests.collect():
        want.update((r.k, d, 1) for d in set(r.new) - set(r.old))
        want.update((r.k, d, -1) for d in set(r.old) - set(r.new))
    assert found == want


def test_near_duplicates_match_brute_force(spark, docs):
    rows = [(r.doc_id, r.text) for r in docs.where("doc_id is not null").distinct().collect()]
    for k in range(60):
        words = some_text(1000 + k % 6, 150).split()
        for _ in range(k % 5):
            words[(k * 37) % 150] = f"edit{k}"
        rows.append((200 + k, " ".join(words)))

    def shingles(text):
        words = (text or "").split()
        return {tuple(words[i : i + 5]) for i in range(max(len(words) - 4, 1 if words else 0))}

    sets, first = {k: shingles(t) for k, t in rows}, {k: k for k, _ in rows}
    for a in sorted(sets):
        for b in sorted(sets):
            if b < a and len(sets[a] & sets[b]) >= 0.8 * len(sets[a] | sets[b]):
                low, high = sorted((first[a], first[b]))
                first = {k: low if v == high else v for k, v in first.items()}
    table = spark.createDataFrame(rows, "doc_id bigint, text string")
    found = {r.doc_id: r.class_id for r in near_dedup.near_duplicate_classes(table).collect()}
    assert found == first
    assert near_dedup.near_duplicate_classes(docs).count() == docs.count()


def test_pairs_in_large_groups_are_found(spark):
    """Texts 2k and 2k + 1 share 0.803 of their runs of words, and 0.779 with all others."""
    passage, rows = some_text(50, 124), []
    for k in range(600):
        rows.append((k, f"{passage} {some_text(5000 + k // 2, 2)} {some_text(9000 + k, 15)}"))
    found = near_dedup.near_duplicate_classes(spark.createDataFrame(rows, "doc_id bigint, text string")).collect()
    assert {r.doc_id: r.class_id for r in found} == {k: k // 2 * 2 for k in range(600)}


def test_dart_signatures_agree_as_weighted_jaccard():
    items = np.arange(1, 4, dtype=np.uint64)
    weights = np.array([1.0, 2.5, 4.0, 1.0, 5.0, 1.0])
    signature = near_dedup.dart_signatures(np.concatenate([items, items]), np.array([3, 3]), weights, 8000)
    assert (signature[0] == signature[1]).mean() == pytest.approx(4.5 / 10, abs=0.03)


def test_near_equal_lines_join_the_same_components(spark):
    rng = random.Random(3)
    lines = {"the quick brown fox jumps"}
    while len(lines) < 120:
        base = rng.choice(sorted(lines))
        p = rng.randrange(len(base))
        lines.add(rng.choice([base[:p] + "z" + base[p:], base[:p] + base[p + 1 :], base[:p] + rng.choice("abc") + base[p + 1 :]]))
    lines = sorted(lines)

    def close(a, b):
        a, b = sorted((a, b), key=len)
        k = next((k for k in range(len(a)) if a[k] != b[k]), len(a))
        return len(b) - len(a) <= 1 and a[k + (len(a) == len(b)) :] == b[k + 1 :]

    def classes(links):
        first = list(range(len(lines)))
        for a, b in links:
            low, high = sorted((first[a], first[b]))
            first = [low if v == high else v for v in first]
        return first

    table = spark.createDataFrame(list(enumerate(lines)), "id bigint, line string")
    found = [(r.a, r.b) for r in line_dedup.near_equal_lines(table).collect()]
    assert all(close(lines[a], lines[b]) for a, b in found)
    assert classes(found) == classes([(a, b) for a in range(len(lines)) for b in range(a) if close(lines[a], lines[b])])


def test_first_of_repeated_lines_stays(spark, docs):
    one, two = "a common line of some length", "a common line of some lengths"
    rows = [(1, f"{one}\nown\n\n{one}", "", 0, ""), (2, f"other\n{two}", "", 0, ""), (3, None, "", 0, "")]
    found = {r.row.doc_id: (r.cleaned, r.n_removed) for r in line_dedup.remove_repeated_lines(spark.createDataFrame(rows, DOCS)).collect()}
    assert found == {1: (f"{one}\nown\n", 1), 2: ("other", 1), 3: (None, 0)}
    assert line_dedup.remove_repeated_lines(docs).count() == docs.count()


def test_packing_loses_nothing(spark, docs):
    tokenizers = pytest.importorskip("tokenizers")
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    rows = packing.pack(docs, path, 256).toPandas().sort_values(["sequence_id", "offset"])
    before = rows.groupby("sequence_id").length.cumsum() - rows.length
    assert (before == rows.offset).all() and (rows.offset + rows.length <= 256).all()
    plain = tokenizers.Tokenizer.from_file(path)
    want = Counter()
    for r in docs.collect():
        ids = [*plain.encode(r.text or "", add_special_tokens=False).ids, 0]
        want.update((r.doc_id, at, zlib.crc32(np.array(ids[at : at + 256], "<u4").tobytes())) for at in range(0, len(ids), 256))
    found = Counter((None if d != d else int(d), s, c) for d, s, c in zip(rows.doc_id, rows.start, rows.ids_crc32))
    assert found == want


def test_word_by_word_ids_are_the_tokenizers_own():
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    from tokenizers import Tokenizer

    rng = random.Random(2)
    parts = ["Le", "été", "e\u0301", "İ", "Σ", "ΑΣ", "x", "7", "'s", "'", ".", ",", "...", " ", "\n", "\t", "  ", "\u00a0", "日本", "<|endoftext|>", "!"]
    texts = ["".join(rng.choices(parts, k=rng.randint(0, 12))) for _ in range(5000)]
    texts = [t for t in texts if "<|" not in t or "|> " in t]
    ids, counts = packing.WordEncoder(path).encode(pa.array(["", *texts])[1:])
    expected = [e.ids for e in Tokenizer.from_file(path).encode_batch(texts, add_special_tokens=False)]
    assert counts.tolist() == [len(e) for e in expected]
    assert ids.tolist() == [i for e in expected for i in e]


def test_plan_is_close_to_the_least_number_of_sequences():
    lengths = np.random.default_rng(1).integers(1, 257, 20000)
    histogram = np.bincount(lengths, minlength=257)
    plan = packing.plan_sequences(histogram)
    placed = Counter()
    for pieces, count in plan:
        assert sum(pieces) <= 256
        for p in pieces:
            placed[p] += count
    assert placed == Counter(lengths.tolist())
    assert sum(c for _, c in plan) <= 1.01 * lengths.sum() / 256


def test_quality_model_ranks_held_out_rows(spark, docs):
    rng = random.Random(1)
    bad = ("vile", "plain", "fine")
    rows = [(k, some_text(k, 40) + " " + " ".join([bad[k % 3]] * rng.randint(1, 3))) for k in range(900)]
    table = spark.createDataFrame(rows, "doc_id bigint, text string")
    ratings = table.where("doc_id < 600").select("doc_id", (F.col("doc_id") % 3).alias("grade"))
    model = quality_model.train(table, ratings, 3)
    found = quality_model.score(table.where("doc_id >= 600"), model).toPandas()
    assert ((found.expected_grade.round() == found.doc_id % 3).mean()) > 0.9
    assert quality_model.score(docs, quality_model.train(docs, ratings.limit(0), 3)).where("kept").count() == docs.count()


def test_language_follows_text_and_evidence(spark):
    rows = [(k, ("the cat and the dog ", "der hund und die katze ")[k % 2] * 3, ("en", "de")[k % 2]) for k in range(60)]
    model = language_id.train(spark.createDataFrame(rows, "doc_id bigint, text string, lang string"))
    judged = [(k, t, lang, None, f"{lang}.example") for k, t, lang in rows] + [(90, None, "de", None, "de.example"), (None, "", None, None, None)]
    found = language_id.identify(spark.createDataFrame(judged, "doc_id bigint, text string, declared string, suffix string, host string"), model).collect()
    assert len(found) == len(judged)
    assert {r.doc_id: r.language for r in found if r.doc_id is not None} == {**{k: lang for k, _, lang in rows}, 90: "de"}


def test_no_language_is_known_without_labelled_texts(spark, docs):
    rows = docs.select("doc_id", "text", *[F.lit(None).cast("string").alias(c) for c in ("lang", "declared", "suffix", "host")])
    model = language_id.train(rows)
    assert {tuple(r[1:]) for r in language_id.identify(rows, model).collect()} == {(None, None)}
    assert language_id.identify(rows.limit(0), language_id.train(rows.limit(0))).count() == 0


def test_declared_language_is_found_anywhere_and_on_any_page(spark):
    late = f"<!-- {'x' * 5000} --><html lang='fr'>"
    rows = [(1, "http://a.example/en/7", late), (2, "http://b.example/en/8", "<html>"), (3, "http://c.example/en/8", '<html lang="de">')]
    rows += [(4, "http://d.example/en/8", "<html lang=it>"), (5, "http://e.example/en/9", None)]
    found = language_id.page_evidence(spark.createDataFrame(rows, "page_id bigint, url string, html string")).collect()
    assert {r.doc_id: (r.declared, r.host) for r in found} == {7: ("fr", "a.example"), 8: ("de", "b.example"), 9: (None, "e.example")}
