"""Corpus jobs over documents, against plain one-machine versions."""

from __future__ import annotations

import hashlib
import os
import struct
import zlib
from collections import Counter
from itertools import pairwise, product

import numpy as np
import pyarrow.parquet as pq
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from kilnwise.llm import components, decontaminate, hilbert, lexer, minhash, mixing, simhash, token_files, toxicity
from tests.llm.conftest import prose

TOKENIZER = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def _by_id(row) -> tuple[bool, int]:
    return row.doc_id is not None, row.doc_id or 0


def test_token_files_give_back_every_documents_ids(odd_docs, no_docs):
    encode = Tokenizer.from_file(TOKENIZER).encode
    want = Counter()
    for r in odd_docs.collect():
        ids = [*encode(r.text or "", add_special_tokens=False).ids, 2]
        want[r.doc_id, len(ids), zlib.crc32(struct.pack(f"<{len(ids)}I", *ids))] += 1
    files = token_files.write_token_files(odd_docs, TOKENIZER)
    got = sorted(token_files.read_token_files(files).collect(), key=lambda r: r.start)
    assert Counter((r.doc_id, r.n_tokens, r.ids_crc32) for r in got) == want
    assert got[0].start == 0 and all(b.start == a.start + a.n_tokens for a, b in pairwise(got))
    assert [_by_id(r) for r in got] == sorted(_by_id(r) for r in got)
    (one,) = token_files.read_token_files(files, [23], with_tokens=True).collect()
    assert one.tokens == [*encode("one", add_special_tokens=False).ids, 2]
    assert token_files.read_token_files(token_files.write_token_files(no_docs, TOKENIZER)).count() == 0


def test_pieces_encode_like_whole_texts():
    with open(TOKENIZER, encoding="utf-8") as f:
        encoder = token_files.Encoder(f.read())
    words = ["it's", "'re", "x,y", "(a)", "''s", "a_b", "3.14", "--", "É,", "don't,", "!'ll", "\n\n", "  ", "\t", "[x]'s", "http://a.b/c?d=1"]
    rng = np.random.default_rng(3)
    for _ in range(300):
        text = "".join(w + rng.choice(["", " ", "  ", "\n"]) for w in rng.choice(words, 12))
        assert encoder.ids(text) == encoder._encode(text), text


def test_simhash_groups_match_all_pairs(odd_docs, no_docs):
    rows = odd_docs.collect()
    prints = np.array([simhash.fingerprint(r.text) for r in rows]).view(np.uint64)
    near = np.bitwise_count(prints[:, None] ^ prints) <= 4
    for _ in rows:
        near = near | (near.astype(int) @ near.astype(int) > 0)
    want = Counter((r.doc_id, f"{p:016x}", min((o.doc_id for o, n in zip(rows, line, strict=True) if n and o.doc_id is not None), default=None))
                   for r, p, line in zip(rows, prints.tolist(), near, strict=True))
    got = simhash.near_duplicate_groups(odd_docs)
    assert Counter(tuple(r) for r in got.collect()) == want
    kept = simhash.drop_near_duplicates(odd_docs)
    assert kept.columns == odd_docs.columns
    assert kept.count() == len({line.tobytes() for line in near})
    assert simhash.near_duplicate_groups(no_docs).count() == 0


def test_gray_order_search_finds_dense_groups():
    rng = np.random.default_rng(0)
    flips = np.bitwise_or.reduce(np.uint64(1) << rng.integers(0, 64, (1500, 3), dtype=np.uint64), axis=1)
    bits = np.unique(np.repeat(rng.integers(0, 2**63, 15, dtype=np.uint64), 100) ^ flips)
    label = simhash.links_in_nodes(np.zeros(len(bits)), bits)
    near = np.bitwise_count(bits[:, None] ^ bits) <= 4
    want = np.arange(len(bits))
    while (new := np.array([want[n].min() for n in near])).tolist() != want.tolist():
        want = new
    while (label[label] != label).any():
        label = label[label]
    assert label.tolist() == want.tolist()


def test_components_follow_long_chains(spark):
    edges = [(i, i + 1) for i in range(30)] + [(100, 90), (90, 95), (7, 7)]
    got = components.component_roots(spark.createDataFrame(edges, "x long, y long")).collect()
    assert {tuple(r) for r in got} == {(i, 0) for i in range(1, 31)} | {(95, 90), (100, 90)}


def test_contained_items_match_a_plain_search(spark, odd_docs, no_docs):
    quoted = prose(70, 30)
    docs = spark.createDataFrame([(500, prose(71, 4000) + ", " + quoted.upper() + ". " + prose(72, 900)), (501, " ".join(quoted.split()[:20]))], "doc_id long, text string")
    docs = odd_docs.select("doc_id", "text").unionByName(docs)
    items = spark.createDataFrame([(1, quoted), (1, quoted), (2, "one"), (3, None), (4, prose(80, 25)), (5, prose(3, 40))], "item_id long, text string")
    got = decontaminate.contained_items(docs, items)
    found = {(r.doc_id, r.item_id) for r in got.collect()}
    assert found == {(500, 1), (23, 2), (3, 5), (20, 5), (21, 5)}
    kept = decontaminate.drop_contaminated(docs, items)
    assert kept.count() == docs.count() - 5
    assert decontaminate.contained_items(no_docs, items).count() == 0
    assert decontaminate.drop_contaminated(odd_docs, items.limit(0)).count() == odd_docs.count()


def test_hilbert_neighbours_touch():
    for n, bits in ((2, 4), (3, 3)):
        states, ranks = hilbert.curve_table(n)
        place = {}
        for cell in product(range(1 << bits), repeat=n):
            state = index = 0
            for i in reversed(range(bits)):
                at = (state << n) + sum(((x >> i) & 1) << k for k, x in enumerate(cell))
                state, index = states[at], (index << n) + ranks[at]
            place[index] = cell
        assert sorted(place) == list(range(1 << (n * bits)))
        assert all(sum(abs(a - b) for a, b in zip(place[i], place[i + 1], strict=True)) == 1 for i in range(len(place) - 1))


def test_shards_are_even_and_gapless(odd_docs, no_docs):
    rows = hilbert.shard_along_curve(odd_docs).collect()
    assert Counter((r.doc_id, r.size) for r in rows) == Counter((r.doc_id, len((r.text or "").encode()) + 1) for r in odd_docs.collect())
    sizes = Counter(r.shard for r in rows)
    assert set(sizes) == set(range(8)) and max(sizes.values()) - min(sizes.values()) <= 1
    assert {(r.shard, r.slot) for r in rows} == {(s, i) for s, n in sizes.items() for i in range(n)}
    assert hilbert.shard_along_curve(no_docs).count() == 0


def test_filters_on_each_dimension_skip_shards(spark, odd_docs):
    stored = hilbert.write_shards(odd_docs)
    assert Counter(map(str, stored.select(*odd_docs.columns).collect())) == Counter(map(str, odd_docs.collect()))
    rows = [(i, prose(i, 5), f"l{i % 8}", f"s{i // 8 % 8}", i // 64) for i in range(512)]
    stored = hilbert.write_shards(spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long"))
    files = [f.removeprefix("file://") for f in stored.inputFiles()]
    for name, value in (("lang", "l0"), ("source", "s7"), ("n_chars", 0)):
        read = set()
        for f in files:
            meta = pq.ParquetFile(f).metadata
            column = meta.schema.names.index(name)
            ranges = [meta.row_group(g).column(column).statistics for g in range(meta.num_row_groups)]
            if any(r.min <= value <= r.max for r in ranges):
                read.add(os.path.basename(os.path.dirname(f)))
        assert 1 <= len(read) <= 5, (name, read)
        assert stored.where(F.col(name) == value).count() == 64


def test_bins_tell_long_names_with_one_beginning_apart(spark):
    """Bins of whole names equal a plain count of the cuts below them, however skewed the names are."""
    names = [f"https://crawl.example.org/{i:02}" for i in range(40)]
    rows = [(names[i % 40] if i % 3 else names[7],) for i in range(1200)] + [(None,), ("",)]
    docs = spark.createDataFrame(rows, "source string").repartition(5)
    got = {r.source: r.bin for r in docs.select("source", hilbert.metadata_bins(docs, ["source"])[0].alias("bin")).distinct().collect()}
    values = sorted(r[0] for r in rows if r[0] is not None)
    cuts = {values[-(-i * len(values) // 32) - 1] for i in range(1, 32)}
    assert got == {None: 0} | {v: sum(c < v for c in cuts) for v in set(values)}
    assert len(set(got.values())) > 15


def test_mix_meets_targets(odd_docs, no_docs):
    plan = mixing.with_takes(odd_docs, "source").cache()
    again = mixing.with_takes(odd_docs, "source")
    assert Counter(map(str, plan.collect())) == Counter(map(str, again.collect()))
    assert plan.count() == odd_docs.count()
    sums = plan.groupBy("source").agg(F.sum("size").alias("size"), F.max("source_size").alias("source_size"), F.max("target").alias("target"), F.sum("taken").alias("taken")).collect()
    total = sum(r["size"] for r in sums)
    for r in sums:
        assert r["size"] == r["source_size"] and abs(r["taken"] - r["target"]) <= 3 and r["target"] <= 2 * r["size"]
    assert abs(sum(r["target"] for r in sums) - 1.5 * total) < 1e-3 * total
    assert plan.where("taken > 2 * size").count() == 0
    mixed = mixing.mixed_documents(odd_docs)
    assert mixed.columns == odd_docs.columns
    assert sum(len(r.text.encode().split()) for r in mixed.collect()) == sum(r["taken"] for r in sums)
    assert mixing.mixed_documents(no_docs).count() == 0


def test_columns_may_be_named_like_those_of_the_plan(odd_docs):
    named = odd_docs.select("*", *(F.lit(f"my {c}").alias(c) for c in ("size", "target", "ranges", "taken", "shard", "slot", "curve_index")))
    mixed = mixing.mixed_documents(named)
    assert mixed.columns == named.columns and {tuple(r) for r in mixed.select("size", "ranges").collect()} == {("my size", "my ranges")}
    stored = hilbert.write_shards(named)
    assert {tuple(r) for r in stored.select("size", "doc_shard", "doc_slot").collect()} == {("my size", "my shard", "my slot")}
    assert stored.count() == named.count() and stored.select("shard").distinct().count() == 8


def test_mix_keeps_small_sources_beside_huge_ones(spark):
    sizes = [("a", 3_000_000_000), ("b", 1_500_000_000)] + [(f"small{i:03}", 20 * 3 ** (i % 12)) for i in range(300)]
    table = spark.createDataFrame([([name], words) for name, words in sizes], "_source array<string>, _words long")
    plan = mixing._source_plan(table, mixing.WEIGHTS, mixing.SHARE, mixing.MOST, mixing.SHARDS, seed=11).collect()
    assert len(plan) == len(sizes)
    for r in plan:
        assert abs(r["_take"] - r["target"]) <= max(1, 0.04 * r["target"]), r
        shards = np.diff([0, *r["_shard_ends"]])
        assert shards.max() <= r["target"] / mixing.SHARDS * 1.5 + 1, r


def test_fingerprints_estimate_shared_shingles(odd_docs, no_docs):
    a, b = prose(1, 300), prose(1, 300).split()
    b = " ".join(b[:200] + prose(2, 100).split())
    sets = [{tuple(t.split()[i : i + 5]) for i in range(296)} for t in (a, b)]
    true = len(sets[0] & sets[1]) / len(sets[0] | sets[1])
    signatures = minhash.signatures([a, b])
    assert abs(minhash.likeness(signatures[:1], signatures[1:])[0] - true) < 0.2
    got = minhash.fingerprint_edits(odd_docs).collect()
    assert Counter((r.doc_id, r.n_chars) for r in got) == Counter((r.doc_id, len(r.text or "")) for r in odd_docs.collect())
    prints = {r.doc_id: r.fingerprint for r in got if r.doc_id is not None}
    assert prints[3] == prints[20] != prints[4]
    assert minhash.fingerprint_edits(no_docs).count() == 0


def test_edited_texts_take_their_end_from_the_next_document(spark):
    texts = {3 * i: prose(i, i % 7 * 9) + "é😀" * (i % 3) for i in range(40)} | {1: "", 2: "x"}
    rows = {r.doc_id: r for r in minhash.fingerprint_edits(spark.createDataFrame([*texts.items()], "doc_id long, text string").repartition(5)).collect()}
    order = sorted(texts, reverse=True)
    for this, following in zip(order, [*order[1:], order[0]], strict=True):
        text, end = texts[this], texts[following]
        changed = text[: len(text) - len(text) // 2] + end[: len(text) // 2]
        own, new, after = (minhash.signatures([t]) for t in (text, changed, end))
        assert rows[this].edited_sha256 == hashlib.sha256(changed.encode()).hexdigest()
        assert (rows[this].near_edited, rows[this].near_next) == (minhash.likeness(own, new)[0], minhash.likeness(own, after)[0])


def test_near_copies_anywhere_share_a_class(spark, odd_docs, monkeypatch):
    monkeypatch.setattr(minhash, "BLOCK", 8)
    rng = np.random.default_rng(4)
    texts = [prose(i, 120) for i in range(60)]
    for i in range(60):
        changed = texts[i % 4].split()
        for at in rng.integers(0, 120, i % 5):
            changed[at] = f"new{i}"
        texts.append(" ".join(changed))
    rows = [(1000 + i, texts[i]) for i in rng.permutation(len(texts)).tolist()]
    docs = spark.createDataFrame(rows, "doc_id long, text string").unionByName(odd_docs.select("doc_id", "text"))
    rows = docs.collect()
    sets = [set(s.tolist()) for s in minhash.shingle_sets([r.text for r in rows])]
    near = np.array([[5 * len(a & b) >= 4 * len(a | b) for b in sets] for a in sets])
    for _ in range(8):
        near = near.astype(int) @ near.astype(int) > 0
    want = Counter((r.doc_id, min((o.doc_id for o, n in zip(rows, line, strict=True) if n and o.doc_id is not None), default=None)) for r, line in zip(rows, near, strict=True))
    assert Counter((r.doc_id, r.class_id) for r in minhash.fingerprint_edits(docs).collect()) == want


def test_lexer_hashes_words_alike_anywhere():
    w = lexer.words(["alpha beta", None, "", "Beta, ALPHA!"])
    assert w.counts.tolist() == [2, 0, 0, 2]
    assert w.hashes[0] == w.hashes[3] != w.hashes[1] == w.hashes[2]


def test_toxicity_learns_held_out_labels(spark, odd_docs, no_docs):
    # Invented insults stand for the toxic words.
    texts = [prose(i, 150) + (" blorgish zonkhead " + prose(i + 900, 20) if i % 4 == 0 else "") for i in range(400)]
    docs = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "doc_id long, text string")
    labels = spark.createDataFrame([(i, int(i % 4 == 0)) for i in range(300)] + [(5, None), (None, 1)], "doc_id long, toxic int")
    model = toxicity.fit(docs, labels)
    found = {r.doc_id for r in toxicity.with_scores(docs, model).where("score >= 0.3").collect()}
    new = set(range(300, 400))
    assert len(found & new ^ {i for i in new if i % 4 == 0}) <= 3
    scored = toxicity.with_scores(odd_docs, model, "toxicity")
    assert scored.where("toxicity between 0 and 1").count() == odd_docs.count()
    assert toxicity.with_scores(no_docs, toxicity.fit(no_docs, labels.limit(0))).count() == 0
