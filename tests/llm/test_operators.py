"""Each operator on small made-up rows, compared with a plain version of what it promises."""

from __future__ import annotations

import random
import re
import tracemalloc
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from vigilog.llm import (bpe, decontamination, embedding_links, language, likelihood, packing, repeated_passages,
                         sharding, similar_texts, token_counts, token_files)

VOCABULARY = "byte_bpe_50k.json"
COLUMNS = "doc_id long, text string, lang string, source string, n_chars long, row string"


def _words(seed: int, count: int) -> str:
    rng = random.Random(seed)
    return " ".join("".join(rng.choice("abcdeéß") for _ in range(rng.randint(2, 7))) for _ in range(count))


@pytest.fixture(scope="module")
def texts() -> list[tuple]:
    """Copies, near copies, shared passages, odd and missing values; all invented."""
    passage = _words(1, 90)
    base = _words(2, 120).split(" ")
    near = [" ".join([*base[:k * 9], "changed", *base[k * 9 + 1:]]) for k in range(8)]
    values = [None, "", " \n\t ", "one", "Two words", "don't  stop<|endoftext|>'ll\n\n x", "a" * 3000, *near, near[0],
              _words(3, 60) + passage + _words(4, 80), passage + " " + _words(5, 300), _words(6, 2500),
              "日本語 text 12 ٣", *(_words(k, 30) for k in range(20, 30))]
    rows = [(k, x, "en" if k % 2 else None, "s" * (k % 3), len(x or ""), "clash") for k, x in enumerate(values)]
    return [*rows, rows[8], (None, "no id but text", None, None, None, None)]


@pytest.fixture(scope="module")
def frame(spark, texts):
    return spark.createDataFrame(texts, COLUMNS).repartition(3)


@pytest.fixture(scope="module")
def library():
    from tokenizers import Tokenizer

    return Tokenizer.from_file(bpe.vocabulary_path(VOCABULARY))


def _ids(library, text: str | None, end: int) -> np.ndarray:
    return np.array([*library.encode(text or "", add_special_tokens=False).ids, end], "<u4")


def test_encoder_and_merger_agree_with_the_library(library):
    rng = random.Random(5)
    parts = ["a", "B", "é", " ", "  ", "\n", "\t", "'", "s", "re", "ll", "1", "!", " ", "漢", "😀", "<|endoftext|>"]
    samples = ["".join(rng.choice(parts) for _ in range(rng.randint(0, 25))) for _ in range(3000)] + [None]
    expected = [library.encode(x or "", add_special_tokens=False).ids for x in samples]
    path = bpe.vocabulary_path(VOCABULARY)
    assert [x.tolist() for x in bpe.Encoder(path).encode(pa.array(samples))] == expected
    assert token_counts.RankMerger(path).count(pa.array(samples)).tolist() == [len(x) for x in expected]


def test_token_counts(frame, texts, library):
    found = token_counts.with_token_counts(frame, bpe.vocabulary_path(VOCABULARY)).collect()
    assert Counter((x.doc_id, x.row, x.n_tokens) for x in found) == Counter(
        (x[0], x[5], len(_ids(library, x[1], 0)) - 1) for x in texts)


def test_packing_places_every_id_once(spark, frame, texts, library):
    pieces = packing.packed(spark, frame, bpe.vocabulary_path(VOCABULARY), window=64).toPandas()
    for _, sequence in pieces.sort_values("offset").groupby("sequence_id"):
        assert (sequence["offset"].to_numpy() == np.cumsum(sequence["length"]) - sequence["length"]).all()
    assert (pieces.groupby("sequence_id")["length"].sum() != 64).sum() <= 1
    expected = Counter((x[0], _ids(library, x[1], 0).tobytes()) for x in texts)
    assert pieces["length"].sum() == sum(len(ids) // 4 * n for (_, ids), n in expected.items())
    for key, part in pieces[pieces["doc_id"] != 8].groupby("doc_id"):  # 8 occurs twice
        assert expected[key, b"".join(part.sort_values("start")["ids"])] == 1


def test_packing_fills_windows_with_combinations():
    histogram = np.zeros(100, np.int64)
    histogram[[30, 70, 20, 40]] = [500, 500, 300, 600]
    plan = packing.plan_windows(histogram, 100)
    assert plan.sequences == (histogram * np.arange(100)).sum() // 100
    assert len(packing.place(plan, 70, 499, 100)) == 1


def test_token_files_round_trip(spark, frame, texts, library, tmp_path):
    token_files.write_token_files(spark, frame, str(tmp_path), bpe.vocabulary_path(VOCABULARY))
    found = token_files.read_token_files(spark, str(tmp_path)).orderBy("start").collect()
    assert [x.start for x in found] == [sum(y.n_ids for y in found[:k]) for k in range(len(found))]
    assert [x.key for x in found] == sorted((x[0] for x in texts), key=lambda k: (k is not None, k))
    assert Counter((x.key, bytes(x.ids)) for x in found) == Counter(
        (x[0], _ids(library, x[1], 2).tobytes()) for x in texts)


@pytest.mark.parametrize("counts", [[5], [3, 0, 1], [1] * 300, [2 ** min(k, 40) for k in range(60)]])
def test_code_lengths_are_complete_and_limited(counts):
    lengths = token_files.code_lengths(np.array(counts))
    used = lengths[lengths > 0]
    assert ((lengths > 0) == (np.array(counts) > 0)).all() and used.max() <= 16
    assert len(used) == 1 or sum(2.0 ** -used) == 1


@pytest.mark.parametrize("together", [1, repeated_passages.TOGETHER])
def test_repeated_passages_match_brute_force(spark, frame, texts, monkeypatch, together):
    monkeypatch.setattr(repeated_passages, "TOGETHER", together)
    raw, size = [(x[0], (x[1] or "").encode()) for x in texts], 400
    seen = Counter(x[k:k + size] for _, x in raw for k in range(len(x) - size + 1))
    expected = Counter()
    for key, x in raw:
        gone = np.zeros(len(x), bool)
        for k in range(len(x) - size + 1):
            if seen[x[k:k + size]] > 1:
                gone[k:k + size] = True
        expected[key, bytes(np.frombuffer(x, np.uint8)[~gone])] += 1
    found = repeated_passages.without_repeats(spark, frame).collect()
    assert Counter((x.doc_id, bytes(x.kept)) for x in found) == expected
    assert any(0 < len(kept) < 2500 for _, kept in expected)


def _repeated(texts: list[bytes]) -> list[int]:
    """Bytes of each text in strings of over 50 whole words, or 400 bytes, that start anywhere else too."""
    suffixes = sorted((x[k:], n, k) for n, x in enumerate(texts) for k in range(len(x)))
    covered = [np.zeros(len(x), bool) for x in texts]
    for (one, n, k), (other, m, j) in zip(suffixes, suffixes[1:]):
        shared = next((x for x, (a, b) in enumerate(zip(one, other)) if a != b), min(len(one), len(other)))
        for text, at in ((n, k), (m, j)):
            raw, end = texts[text], at + shared
            split = sum(0 < x < len(raw) and all(y > 127 or chr(y).isalnum() for y in raw[x - 1:x + 1]) for x in (at, end))
            if shared >= 400 or len(raw[at:end].split()) - split > 50:
                covered[text][at:end] = True
    return [int(x.sum()) for x in covered]


@pytest.mark.parametrize("together", [1, repeated_passages.TOGETHER])
def test_repeated_passages_of_many_words_match_brute_force(spark, monkeypatch, together):
    monkeypatch.setattr(repeated_passages, "TOGETHER", together)
    rng, texts = random.Random(3), []
    shared = [_words(k, count) for k, count in enumerate((49, 50, 51, 52, 55, 70, 160), 200)]
    shared += [" ".join("ab"[k * k % 7 % 2] + str(k % 10) for k in range(60)), _words(210, 120).replace(" ", "")]
    for seed in range(16):
        parts = [_words(300 + seed, rng.randint(0, 40))]
        for k in range(rng.randint(1, 3)):
            parts += [rng.choice(shared), _words(400 + 10 * seed + k, rng.randint(0, 30))]
        texts.append(rng.choice([" ", "(", "x"]).join(parts))
    texts += [shared[3], shared[3], shared[1], shared[1]]
    found = repeated_passages.without_repeats(
        spark, spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()
    expected = _repeated([x.encode() for x in texts])
    assert {x.doc_id: x.n_repeated for x in found} == dict(enumerate(expected))
    assert min(expected) == 0 < max(expected)


def test_memory_of_ordering_stays_small_when_very_many_texts_share_an_anchor():
    rng, count, block = np.random.default_rng(5), 12_000, 1_000
    shared = _words(1, 60).encode()[:120]
    tracemalloc.start()
    together = repeated_passages.Stretches()
    for first in range(0, count, block):
        noise = rng.integers(97, 123, (block, 680), np.uint8)
        found = [x[:400].tobytes() + shared + x[400:].tobytes() for x in noise]
        together.add((7,) * block, (400,) * block, tuple(found))
    tracemalloc.reset_peak()
    exact, _ = repeated_passages.repeated_parts(together, np.arange(count) < 2)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert (exact[1] > exact[0]).sum() == 2
    assert peak < 4_000 * count  # the aligned bytes of a stretch and their word counts take 6,400 bytes


def test_places_of_a_common_phrase_are_parted():
    phrase, places = b"a phrase that is in very many texts", []
    for seed in range(40):
        raw = _words(seed, 200).encode()[:450] + phrase + _words(seed + 100, 200).encode()[:450]
        places.append([x[0] for x in repeated_passages.stretches(pa.py_buffer(raw), 450, 7, True)])
    assert len({x for keys in places for x in keys}) == 80


def test_shared_passages_of_over_fifty_words_go(spark):
    def text(seed: int, passage: str) -> str:
        return f"{_words(seed, 70)} {seed} ({passage}) {seed} {_words(seed + 1, 70)}"

    long, short = (" ".join(f"{k % 7}{chr(97 + k % 26)}" for k in range(count)) for count in (51, 50))
    short = short.upper()
    rows = [(1, text(50, long), 0), (2, text(52, long), 0), (3, text(54, short), 0), (4, text(56, short), 0)]
    found = repeated_passages.deduplicated(spark, spark.createDataFrame(rows, "doc_id long, text string, n_chars long"))
    found = {x.doc_id: x.text for x in found.collect()}
    assert all(long not in found[k] and found[k].startswith(_words(48 + 2 * k, 70)) for k in (1, 2))
    assert [found[k] for k in (3, 4)] == [rows[2][1], rows[3][1]]


def _shingles(text: str | None) -> frozenset:
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return frozenset(tuple(words[k:k + 5]) for k in range(max(len(words) - 4, 1))) if words else frozenset()


def test_similar_texts_match_all_pairs(spark, frame, texts):
    rows = [x for x in texts if x[0] is not None]
    sets, reach = {x[0]: _shingles(x[1]) for x in rows}, {x[0]: x[0] for x in rows}
    for _ in rows:
        for a, one in sets.items():
            for b, other in sets.items():
                if one and 100 * len(one & other) >= 80 * len(one | other):
                    reach[a] = reach[b] = min(reach[a], reach[b])
    found = similar_texts.similar_texts(spark, frame).where("doc_id is not null").collect()
    assert {(x.doc_id, x.n_shingles, x.component_id) for x in found} == {
        (k, len(sets[k]), reach[k]) for k in sets}
    assert len(found) == len(rows) and max(Counter(reach.values()).values()) >= 8


def test_one_of_similar_texts_stays_whatever_the_ids(spark):
    one, two, three, other = (_words(k, 60) for k in (70, 71, 72, 73))
    rows = [(None, one), (None, one), (5, two), (5, two), (6, three), (7, three), (7, other)]
    kept = similar_texts.one_of_each(spark, spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert Counter(map(tuple, kept)) == Counter([(None, one), (5, two), (6, three), (7, other)])


def test_benchmark_words_and_hits(spark, frame, texts):
    items = [(1, _words(1, 90)), (2, "Two WORDS"), (3, None), (4, "!!"), (None, "one"), (1, "one")]
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    for size in (1 << 20, 100):  # in one pass and in several
        found = {(x.doc_id, x.n_words, x.n_hit, tuple(x["items"])) for x in decontamination.find_passages(
            spark, frame, benchmark, pass_bytes=size).collect()}
        assert {(3, 1, 1, ("1",)), (4, 2, 2, ("2",)), (0, 0, 0, ()), (2, 0, 0, ())} <= found
        assert next(x for x in found if x[0] == 17)[2:] == (90, ("1",))


def test_embedding_links_match_all_pairs(spark):
    rng = np.random.default_rng(1)
    centres = rng.normal(size=(30, 16))
    vectors = [(c + rng.normal(size=16) * 0.12).tolist() for c in centres for _ in range(7)]
    odd = [None, [], [0.0] * 16, [float("nan")] * 16, [None] * 16, vectors[0], [2 * x for x in vectors[0]], [1.0, 2.0]]
    rows = list(enumerate([*vectors, *odd]))
    frame = spark.createDataFrame([*rows, rows[3]], "vec_id long, embedding array<double>")
    found = {x.vec_id: x for x in embedding_links.linked(frame).collect()}
    units = {k: np.array(v) / np.linalg.norm(v) for k, v in rows if v and len(v) == 16 and None not in v and any(v)
             and np.isfinite(v).all()}
    for key, _ in rows:
        links = sum(units[key] @ x >= 0.9 for k, x in units.items() if k != key) if key in units else 0
        assert found[key].n_links == links
        assert found[key].kept == (found[key].component_id == key)
        assert links or found[key].kept


def test_isolated_links_in_a_dense_group_are_found(spark):
    rng = np.random.default_rng(4)
    count, pairs = 3000, 200
    rest = np.linalg.qr(rng.normal(size=(257, 257)))[0]
    centre, side = rest[0], rng.normal(size=(count, 256)) @ rest[1:]
    side /= np.linalg.norm(side, axis=1, keepdims=True)
    side[:pairs] = 0.45 * side[pairs:2 * pairs] + np.sqrt(1 - 0.45 ** 2) * side[:pairs]
    side /= np.linalg.norm(side, axis=1, keepdims=True)
    vectors = np.sqrt(0.85) * centre + np.sqrt(0.15) * side
    near = vectors @ vectors.T >= 0.9
    frame = spark.createDataFrame([(k, x.tolist()) for k, x in enumerate(vectors)], "vec_id long, embedding array<double>")
    found = {x.vec_id: (x.n_links, x.component_id) for x in embedding_links.linked(frame).collect()}
    assert near.sum() > count + pairs
    assert [found[k][0] for k in range(count)] == (near.sum(1) - 1).tolist()
    assert all(found[k][1] == found[k + pairs][1] for k in range(pairs) if near[k, k + pairs])


def test_shards_are_near_equal_and_slots_gapless(spark, frame, texts):
    found = sharding.sharded(spark, frame, shards=5).toPandas()
    assert sorted(found["size"]) == sorted(len((x[1] or "").encode()) + 16 for x in texts)
    assert found["text_crc32"].isin([zlib.crc32((x[1] or "").encode()) for x in texts]).all()
    sizes = found.groupby("shard")["size"].sum()
    assert len(sizes) >= 3 and sizes.max() - sizes.min() <= 2 * found["size"].max()
    for _, shard in found.groupby("shard"):
        assert sorted(shard["slot"]) == list(range(len(shard)))


def test_languages_are_told_apart(spark):
    syllables = {"xx": ["ka", "to", "mi"], "yy": ["sch", "und", "er"]}
    rng = random.Random(2)
    rows = [(k, "".join(rng.choice(syllables[x]) + rng.choice(["", " "]) for _ in range(80)), x)
            for k in range(200) for x in [("xx", "yy")[k % 2]]]
    frame = spark.createDataFrame([*rows, (900, None, "xx"), (901, "12 !?", None), (902, "", "yy")],
                                  "doc_id long, text string, lang string")
    network = language.train_network(frame.where("doc_id < 120"))
    found = {x.doc_id: x for x in language.with_language(frame, network).collect()}
    assert sum(found[k].lang_pred == x for k, _, x in rows if k >= 120) >= 76
    assert [found[k].lang_pred for k in (900, 901, 902)] == ["und"] * 3


def test_rare_languages_are_learned(spark):
    rows = [(k, _words(k, 20), "rare" if k % 1000 == 7 else "common") for k in range(3000)]
    frame = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    assert language.train_network(frame, sample=100).languages == ["common", "rare"]


def test_texts_stay_without_any_label(spark):
    rows = [(1, "some words", None), (2, "12 34", None), (3, "日本語", None), (4, None, None)]
    frame = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    assert {x.doc_id for x in language.identified(frame).collect()} == {1, 3}


def test_lattice_sums_all_segmentations():
    pieces = [b" ", b"a", b"b", b"ab", b" a", b"aba"]
    chances = [0.1, 0.2, 0.1, 0.3, 0.2, 0.1]

    def every(text: bytes) -> float:
        return sum(p * every(text[len(x):]) for x, p in zip(pieces, chances) if text.startswith(x)) if text else 1.0

    words = [b"abab", b"a", b"abaabab", b"b"]
    found = likelihood.Lattice(pieces, np.log10(chances)).score(words)
    assert np.allclose(found, [np.log10(every(b" " + x)) for x in words])


def test_likelihood_counts_match_brute_force(spark, frame, texts, monkeypatch):
    monkeypatch.setattr(likelihood, "FREQUENT", 20)
    learn = frame.selectExpr("doc_id", "text", "coalesce(doc_id % 3 != 0, false) as learn")
    found = likelihood.with_likelihood(spark, learn, "learn", bpe.vocabulary_path(VOCABULARY)).collect()
    words = lambda x: re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), x or "")) + ["\n"]
    counts = Counter(w for x in texts if x[0] is not None and x[0] % 3 for w in words(x[1]))
    total = sum(counts.values())
    expected = sorted((len(words(x[1])), sum(w in counts for w in words(x[1])), round(sum(
        np.log10((counts[w] + 1) / (total + len(counts) + 1)) for w in words(x[1])), 6)) for x in texts)
    assert sorted((x.n_tokens, x.n_known, round(x.base_score, 6)) for x in found) == expected
    assert all(x.train_tokens == total and x.score < 0 for x in found)


def test_empty_tables(spark, frame):
    none, path = frame.where("false"), bpe.vocabulary_path(VOCABULARY)
    assert packing.packed(spark, none, path).isEmpty()
    assert similar_texts.similar_texts(spark, none).isEmpty()
    assert repeated_passages.without_repeats(spark, none).isEmpty()
    assert sharding.sharded(spark, none).isEmpty()
    assert language.with_language(none, language.train_network(none)).isEmpty()
    assert likelihood.with_likelihood(spark, none.selectExpr("doc_id", "text", "true as learn"), "learn", path).isEmpty()
    assert embedding_links.linked(spark.createDataFrame([], "vec_id long, embedding array<float>")).isEmpty()
