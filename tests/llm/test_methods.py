"""The methods behind the corpus operators against brute force, on made-up input."""

from __future__ import annotations

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from txnrisk.llm import exact_dedup, near_dedup, personal_data, piece_codec, slot_sharding
from txnrisk.llm import source_mixing
from txnrisk.llm.corpus_queries import read_model


def test_every_source_stays_within_one_block_of_its_share():
    rng = random.Random(3)
    for _ in range(50):
        shares = {str(k): rng.randint(1, 60) for k in range(rng.randint(1, 9))}
        turns, length = source_mixing.period(shares), sum(shares.values())
        assert sorted(t for own in turns.values() for t in own) == list(range(length))
        for name, own in turns.items():
            done = np.cumsum(np.isin(np.arange(length), own))
            assert np.abs(done - np.arange(1, length + 1) * shares[name] / length).max() < 1


def test_all_blocks_get_one_turn_when_sources_run_out():
    blocks, shares = {"a": 40, "b": 7, "c": 9, "rest": 3}, {"a": 5, "b": 3, "c": 1, "rest": 1}
    turns = [p["begins"] + k // p["weight"] * p["period"] + p["turns"][k % p["weight"]]
             for p in source_mixing.phases(blocks, shares) for k in range(p["last"] - p["first"])]
    assert sorted(turns) == list(range(59))


def test_null_and_small_sources_weigh_the_roots_of_their_bytes(spark):
    source = (F.when(F.col("id") < 6000, "large").when(F.col("id") >= 9000, F.concat(
        F.lit("small"), (F.col("id") % 20).cast("string"))))
    docs = spark.range(9100).select(F.col("id").alias("doc_id"), source.alias("source"),
                                    F.repeat(F.lit("x"), F.lit(99)).alias("text"))
    mixed = source_mixing.mix_sources(spark, docs, block_bytes=100)
    first = [(r.source or "null").rstrip("0123456789") for r in mixed.where("turn < 300").collect()]
    roots = {"large": 600_000 ** 0.5, "null": 300_000 ** 0.5, "small": 20 * 500 ** 0.5}
    for name, root in roots.items():
        assert abs(first.count(name) - 300 * root / sum(roots.values())) < 2


def test_sketches_fill_and_estimate_similarity():
    rng = np.random.default_rng(1)
    a = rng.integers(0, 1 << 52, 400, dtype=np.uint64)
    sets = [a, np.concatenate([a[100:], rng.integers(0, 1 << 52, 100, dtype=np.uint64)]), a[:1]]
    text_of = np.repeat(np.arange(3), [len(s) for s in sets])
    one, two, single = near_dedup.sketch(text_of, np.concatenate(sets), 3)
    assert (np.stack([one, two, single]) != np.uint64(0xFFFFFFFFFFFFFFFF)).all()
    assert abs((one == two).mean() - 300 / 500) < 0.15


def test_near_copies_in_several_blocks_are_linked(spark, monkeypatch):
    monkeypatch.setattr(near_dedup, "BLOCK_DOCUMENTS", 4)
    words = [f"w{k}" for k in range(60)]
    rows = [(k, " ".join(words[:k] + [f"edit{k}"] + words[k + 1:])) for k in range(5, 20)]
    found = near_dedup.near_duplicates(spark, spark.createDataFrame(rows, "doc_id long, text string"))
    assert {r.component_id for r in found.collect()} == {5}


def test_index_chains_colliding_texts(spark):
    bare = spark.range(60).select(F.col("id").alias("doc_id"), F.lit(1).alias("n_chars"),
                                  (F.col("id") % 20).cast("string").alias("bare"))
    index = exact_dedup.build_index(bare, hash_bits=2, bucket_entries=3).collect()
    assert len(index) == 20 and {r.group_size for r in index} == {3}
    chains = {}
    for r in index:
        chains.setdefault(r.key, []).append(r.chain)
    assert len(chains) <= 4 and all(sorted(c) == list(range(1, len(c) + 1)) for c in chains.values())


def test_a_map_edit_moves_few_slots():
    rng = random.Random(2)
    sizes = {k: rng.randint(900, 1100) for k in range(slot_sharding.SLOTS)}
    first = slot_sharding.edit_map(sizes, {}, 24)
    second = slot_sharding.edit_map(sizes, first, 25)
    loads = [sum(sizes[k] for k, s in second.items() if s == shard) for shard in range(25)]
    moved = sum(first[k] != second[k] for k in first)
    assert max(loads) < 1.02 * min(loads) and moved < 1.2 * slot_sharding.SLOTS / 25


def test_saved_maps_are_versions(spark, tmp_path):
    docs = spark.createDataFrame([(k, "x" * k) for k in range(300)], "doc_id long, text string")
    for version in (1, 2):
        placed = slot_sharding.assign_shards(spark, docs, 5, str(tmp_path / "map"))
        assert {r.map_version for r in placed.collect()} == {version}


@pytest.mark.parametrize("text", ["the cat", "a\nb  c", "▁x y", "", "  ", "日é a", "aaaaaaa"])
def test_best_segmentations_are_the_best_of_all(text):
    lattice = piece_codec.Lattice(read_model(), 4)
    ways = []

    def walk(at, score, ids):
        if at == len(text) + 1:
            ways.append(score)
        for end in range(at + 1, len(text) + 2):
            piece = (" " + text)[at:end]
            found = lattice.pieces.get(piece, None)
            if not found and len(piece) == 1:
                found = lattice._in_bytes(piece)
            if found:
                walk(end, score + found[1], ids + list(found[2]))

    walk(0, 0.0, [])
    best = lattice.best(text)
    assert [s for s, _ in best] == pytest.approx(sorted(ways, reverse=True)[:4])
    assert all(lattice.text(ids) == text for _, ids in best)


def test_labeler_reliabilities_are_recovered():
    rng = random.Random(4)
    counts = {}
    for _ in range(20_000):
        true = rng.random() < 0.3
        votes = tuple(int(rng.random() < (p if true else q))
                      for p, q in ((0.9, 0.05), (0.7, 0.1), (0.8, 0.2)))
        counts[votes] = counts.get(votes, 0) + 1
    share, says = personal_data.reliabilities(counts)
    assert abs(share - 0.3) < 0.05
    assert np.allclose(says[1], [0.9, 0.7, 0.8], atol=0.07)
    assert np.allclose(says[0], [0.05, 0.1, 0.2], atol=0.07)
