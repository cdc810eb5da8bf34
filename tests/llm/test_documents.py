"""Corpus operators against plain definitions, on small rows with nulls, ties, repeats and clashing columns."""

import collections
import itertools
import os
import random
import re
from pathlib import Path

import numpy as np
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from noiselab.llm import exact_copies, id_coder, language, mixing, packing, quality, similar_documents, staging, substrings, token_files
from noiselab.llm.jobs import rotating_schedules

WORD = re.compile(r"[^\x20\x09-\x0D]+")
COLUMNS = "doc_id long, text string, lang string, source string, salt string, keep_id string, component string"


def _texts() -> list:
    """Made-up documents: prose of random words, copies, edited copies, shared passages and odd texts."""
    rnd = random.Random(5)
    vocabulary = ["".join(rnd.choices("abcdefgh", k=rnd.randint(2, 6))) for _ in range(400)]

    def prose(n):
        return rnd.choices(vocabulary, k=n)

    texts = [" ".join(prose(rnd.randint(1, 300))) for _ in range(40)]
    passage, base = prose(60), prose(250)
    texts += [" ".join(prose(40) + passage + prose(rnd.randint(0, 90))) for _ in range(15)]
    for edits in [0, 0, 1, 1, 2, 2, 3, 3, 4, 5, 6, 8, 12] * 3:
        copy = list(base)
        for at in rnd.sample(range(250), edits):
            copy[at] = rnd.choice(vocabulary) + "x"
        texts.append(" ".join(copy))
    texts += [texts[0].upper(), texts[0], texts[1] + " ", "É" + texts[2], "é" + texts[2], " ".join(passage * 3)]
    return texts + [None, "", "", " \n\t", "one", "One", "two words", "a b  c\n\n d ", "12 | 34 !!", "<|endoftext|> x", " ".join(prose(30_000))]


@pytest.fixture(scope="module")
def texts():
    return dict(enumerate(_texts()))


@pytest.fixture(scope="module")
def docs(spark, texts):
    rows = [(i, t, ("x", "y", None)[i % 3], ("b", "a", None, "c")[min(i % 7, 3)], "s", None, "c") for i, t in texts.items()]
    return spark.createDataFrame(rows, COLUMNS).repartition(5)


def _fold(text):
    return "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")


def test_exact_copies(docs, texts):
    groups = collections.defaultdict(list)
    for i, t in texts.items():
        groups[_fold(t)].append(i)
    expected = {i: (max(g), len(g)) for g in groups.values() if len(g) > 1 for i in g}
    assert {r.doc_id: (r.keep_id, r.group_size) for r in exact_copies.copy_groups(docs).collect()} == expected
    kept = exact_copies.drop_copies(docs)
    assert kept.columns == docs.columns
    assert {r.doc_id for r in kept.collect()} == {max(g) for g in groups.values()}


def test_rows_with_the_same_id_are_dropped_each_by_its_own_text(spark):
    rows = [(1, "unique text", "a"), (1, "copied", "b"), (2, "copied", "c"), (3, "twice", "d"), (3, "twice", "d"), (None, "copied", "e"), (None, "no id", "f")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, text_hash string")
    kept = exact_copies.drop_copies(docs)
    assert kept.columns == docs.columns
    assert sorted(map(tuple, kept.collect()), key=repr) == sorted([rows[0], rows[2], rows[3], rows[6]], key=repr)


@pytest.mark.parametrize("size, percent", [(3, 90), (5, 80)])
def test_similar_documents(docs, texts, size, percent):
    sets = {}
    for i, t in texts.items():
        words = WORD.findall(_fold(t))
        sets[i] = {tuple(words[j:j + size]) for j in range(max(1, len(words) - size + 1))} if words else set()
    component = {i: i for i in texts}
    links = [(a, b) for a, b in itertools.combinations(texts, 2)
             if sets[a] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b])]
    for _ in texts:
        for a, b in links:
            component[a] = component[b] = min(component[a], component[b])
    found = {r.doc_id: (r.n_shingles, r.component_id) for r in similar_documents.similar_groups(docs, size, percent / 100).collect()}
    assert found == {i: (len(sets[i]), component[i]) for i in texts}
    assert {r.doc_id for r in similar_documents.drop_similar(docs, size, percent / 100).collect()} == {i for i in texts if component[i] == i}


def test_near_copies_with_appended_text_leave_the_training_data(spark):
    """Made-up texts: a document and its copies with 12%, 20% and 40% more words."""
    words = [f"w{i}" for i in range(504)]
    docs = spark.createDataFrame([(i, " ".join(words + [f"x{i}-{j}" for j in range(more)])) for i, more in enumerate((0, 60, 100, 200))],
                                 "doc_id long, text string")
    assert {r.doc_id for r in corpus_pipeline.keep_one_near_copy(spark, docs, "").collect()} == {0, 3}


def test_finding_near_copies_leaves_only_their_ids_on_disk(docs, texts, monkeypatch):
    made, new_folder = [], staging.new_folder
    monkeypatch.setattr(staging, "new_folder", lambda *a: made.append(new_folder(*a)) or made[-1])
    kept = similar_documents.drop_similar(docs)
    left = [Path(f).name.rpartition("-")[0] for f in made if Path(f.removeprefix("file:")).exists()]
    assert len(made) > 1 and left == ["near-copies"]
    assert 0 < kept.count() < len(texts)


@pytest.mark.parametrize("part, whole", [(9, 10), (4, 5), (17, 20)])
def test_index_keeps_every_similar_pair(part, whole):
    """Whatever shingles count as frequent, two similar sets share an index entry."""
    rnd, rule = np.random.default_rng(3), similar_documents.Rule(5, part, whole)
    for frequent in (1, 60, 128, 200, 256):
        levels = rnd.integers(0, 256, similar_documents.COUNTERS, dtype=np.uint8)
        for _ in range(150):
            n = int(rnd.integers(part // (whole - part), 400))
            a = np.unique(rnd.integers(0, 2**63, n, dtype=np.uint64))
            gone = int(rnd.integers(0, n * (whole - part) // (whole + part) + 1))
            b = np.unique(np.append(rnd.permutation(a)[gone:], rnd.integers(0, 2**63, gone, dtype=np.uint64)))
            shared = len(np.intersect1d(a, b))
            if whole * shared >= part * (len(a) + len(b) - shared):
                entries = [set(similar_documents.index_entries(s, levels, frequent, rule)[0].tolist()) for s in (a, b)]
                assert entries[0] & entries[1]


@pytest.mark.parametrize("window", [35, 12])
def test_repeated_passages(docs, texts, window):
    words = {i: WORD.findall(t or "") for i, t in texts.items()}
    seen = collections.Counter(tuple(w[j:j + window]) for w in words.values() for j in range(len(w) - window + 1))
    expected = {}
    for i, w in words.items():
        gone = {k for j in range(len(w) - window + 1) if seen[tuple(w[j:j + window])] > 1 for k in range(j, j + window)}
        expected[i] = (len(w), len(gone), " ".join(x for k, x in enumerate(w) if k not in gone))
    found = substrings.remove_repeats(docs, window).collect()
    assert {r.doc_id: (r.n_words, r.n_removed, r.kept) for r in found} == expected


def test_passages_are_found_in_texts_of_any_length():
    """Equal passages have equal anchors wherever they stand, beyond 2**24 words too."""
    rnd, span = np.random.default_rng(6), 28
    hashes = rnd.integers(0, 2**63, (1 << 24) + 5000, dtype=np.uint64)
    hashes[-3000:-2000] = hashes[1000:2000]
    places = substrings.anchor_places(hashes, span)
    assert len(places) == len(hashes) - span + 1
    shift = len(hashes) - 4000
    np.testing.assert_array_equal(places[1000:2000 - span + 1] + shift, places[1000 + shift:2000 + shift - span + 1])
    few = substrings.anchor_places(hashes[:700], span, stretch=100)
    assert few.tolist() == [i + int(np.argmin(hashes[i:i + span])) for i in range(700 - span + 1)]
    assert len(substrings.anchor_places(hashes[:span - 1], span)) == 0


def _tokenizer(name):
    return Path(os.environ["TOKENIZER_DIR"], name).read_text("utf-8")


def test_packing(docs, texts):
    definition = _tokenizer("word_bpe_49k.json")
    tokenizer, pieces = Tokenizer.from_str(definition), collections.defaultdict(list)
    rows = packing.pack(docs, definition, end_id=1, length=256).collect()
    for r in rows:
        pieces[r.doc_id].append(r)
    for i, t in texts.items():
        own = sorted(pieces[i], key=lambda r: r.start)
        ids = np.frombuffer(b"".join(r.ids for r in own), "<u4").tolist()
        assert ids == [*tokenizer.encode(t or "", add_special_tokens=False).ids, 1]
        assert [r.start for r in own] == [0, *np.cumsum([r.length for r in own])[:-1]]
    stream = sorted((r.sequence_id * 256 + r.offset, r.length) for r in rows)
    assert all(a + n == b for (a, n), (b, _) in zip(stream, stream[1:])) and stream[0][0] == 0
    assert packing.pack(docs.limit(0), definition, 1).count() == 0


def test_packing_keeps_training_order(spark, tmp_path):
    """A made-up mixture in several files, the later ones larger, and the same rows sorted and joined."""
    path, n = str(tmp_path / "mixture"), 0
    for part, size in enumerate((3, 40, 10, 400, 90)):
        rows = spark.createDataFrame([(i, f"text {i} " * (1 + part)) for i in range(n, n + size)], "doc_id long, text string")
        rows.coalesce(1).write.parquet(str(tmp_path / f"{part}"))
        (written,) = (tmp_path / f"{part}").glob("part-*.parquet")
        (tmp_path / "mixture").mkdir(exist_ok=True)
        (tmp_path / "mixture" / f"part-{part + 99_997:05d}.parquet").write_bytes(written.read_bytes())
        n += size
    stored = spark.read.parquet(path)
    joined = stored.join(stored.select("doc_id"), "doc_id")
    for docs, order in ((stored, 1), (stored.orderBy("doc_id"), 1), (stored.orderBy(-stored["doc_id"]), -1), (joined.orderBy("doc_id"), 1)):
        pieces = corpus_pipeline.pack_sequences(spark, docs, "").where("start = 0").collect()
        assert [r.doc_id for r in sorted(pieces, key=lambda r: (r.sequence_id, r.offset))] == list(range(n))[::order]


def test_token_files(spark, docs, texts, tmp_path):
    definition = _tokenizer("byte_bpe_50k.json")
    tokenizer, path, start = Tokenizer.from_str(definition), str(tmp_path / "ids"), 0
    token_files.write_ids(docs, path, definition, end_id=0)
    rows = {r.doc_id: r for r in token_files.read_ids(spark, path).collect()}
    for i in sorted(texts):
        ids = [*tokenizer.encode(texts[i] or "", add_special_tokens=False).ids, 0]
        assert np.frombuffer(rows[i].ids, "<u4").tolist() == ids and rows[i].start == start
        start += len(ids)


def test_id_coder_round_trip_and_damage():
    rnd = np.random.default_rng(2)
    for ids in (rnd.integers(0, id_coder.LARGEST_ID, 3000), np.zeros(600), rnd.zipf(1.3, 5000) % 50_000, np.zeros(0)):
        ids = ids.astype(np.uint32)
        assert (id_coder.decompress(*id_coder.compress(ids))[:len(ids)] == ids).all()
    length, blocks, checks = id_coder.compress(rnd.integers(0, 9, 1000).astype(np.uint32))
    with pytest.raises(ValueError, match="damaged"):
        id_coder.decompress(length, [b"\x00" * len(blocks[0]), *blocks[1:]], checks)


def test_id_coder_learns_quickly_in_full_frames():
    """Many blocks at once: alternating extremes, a passage that recurs, and ids of every size in one stream."""
    rnd = np.random.default_rng(2)
    extremes = rnd.integers(0, 2, 300_000) * id_coder.LARGEST_ID
    passages = np.tile(rnd.integers(0, 50_000, 90), 4000)
    sizes = (1 << rnd.integers(0, id_coder.LARGEST_ID.bit_length(), 300_000)) - rnd.integers(0, 2, 300_000)
    for ids, most in ((extremes, 150_000), (passages, 300_000), (sizes, 500_000)):
        length, blocks, checks = id_coder.compress(ids.astype(np.uint32))
        assert (id_coder.decompress(length, blocks, checks)[:len(ids)] == ids).all()
        assert sum(map(len, blocks)) < most


def test_mixing(docs, texts):
    counted = docs.withColumn("size", mixing.word_count(docs["text"]))
    rows = mixing.mix(counted, rotating_schedules(docs)).collect()
    assert {r.doc_id: r["size"] for r in rows} == {i: len(WORD.findall(t or "")) for i, t in texts.items()}
    sources = collections.defaultdict(list)
    for r in rows:
        sources[r.source].append(r)
    assert sum(r.mix.taken for r in rows) == pytest.approx(1.5 * sum(r["size"] for r in rows), abs=4)
    for own in sources.values():
        assert {r.mix.source_size for r in own} == {sum(r["size"] for r in own)}
        assert sum(r.mix.taken for r in own) == pytest.approx(own[0].mix.target, abs=1)
        assert own[0].mix.target <= 2 * own[0].mix.source_size
    assert all(r.mix.taken <= 2 * r["size"] for r in rows)
    assert all(0 <= p.position <= 1 for r in rows for p in r.mix.passes)
    taken = mixing.take(docs, rotating_schedules(docs))
    assert taken.columns == docs.columns
    assert sum(len(WORD.findall(r.text or "")) for r in taken.collect()) == sum(r.mix.taken for r in rows)
    assert mixing.take(docs.limit(0), rotating_schedules(docs.limit(0))).count() == 0


@pytest.mark.parametrize("sizes", [
    {"a": 1450, "b": 50, "c": 50, None: 1450}, {"a": 10, "b": 0, "c": 700}, {"a": 0, None: 0}, {"a": 90}, {"a": 10, "b": 300, "c": 300, "d": 3000, None: 20}])
def test_targets_are_filled_by_weight_up_to_twice_a_source(spark, sizes):
    """Sources of made-up sizes, one with no words or tied with the nameless one."""
    weights = dict(zip(sorted(sizes, key=lambda s: (s is None, s)), (5, 2, 1, 5, 2)))
    left, open_sources, targets = 1.5 * sum(sizes.values()), set(sizes), {}
    while open_sources:
        total = sum(weights[s] for s in open_sources)
        full = {s for s in open_sources if left * weights[s] / total >= 2 * sizes[s]}
        targets |= {s: 2 * sizes[s] for s in full} if full else {s: left * weights[s] / total for s in open_sources}
        left, open_sources = left - sum(2 * sizes[s] for s in full), open_sources - full if full else set()
    rows = [(10 * i + j, source, size // 10) for i, (source, size) in enumerate(sizes.items()) for j in range(10)]
    docs = spark.createDataFrame(rows, "doc_id long, source string, size long")
    taken = collections.Counter()
    for r in mixing.mix(docs, rotating_schedules(docs)).collect():
        assert r.mix.target == pytest.approx(targets[r.source])
        taken[r.source] += r.mix.taken
    assert all(taken[s] == pytest.approx(targets[s], abs=1) for s in sizes)


def test_language_of_held_out_text(spark):
    """Two made-up languages of their own syllables."""
    rnd = random.Random(1)

    def say(syllables, n):
        return " ".join("".join(rnd.choices(syllables, k=rnd.randint(1, 3))) for _ in range(n))

    ways = {"xx": ["ka", "lo", "mi", "tur"], "yy": ["schen", "ber", "und", "ig"]}
    known = spark.createDataFrame([(say(s, 200), lang) for lang, s in ways.items() for _ in range(20)] + [(None, "xx"), ("a", None)], "text string, lang string")
    asked = spark.createDataFrame([(say(s, n), lang) for lang, s in ways.items() for n in (30, 3000)] + [(None, "und"), ("", "und"), ("12 !", "und")], "text string, lang string")
    found = asked.select("lang", language.identify(asked["text"], language.fit(known)).alias("p")).collect()
    assert all(r.lang == r.p.lang_pred and r.p.accepted == (r.lang != "und") and 0 <= r.p.score <= 1 for r in found)


def test_quality_of_held_out_text(spark, texts):
    """Prose against made-up junk that repeats one word or lists words between bars."""
    good = [(i, t, 1) for i, t in texts.items() if t and 20 < len(t.split()) < 400]
    bad = [(1000 + i, (t.split()[0] + " ") * 80 if i % 2 else " | ".join(t.split()), 0) for i, t, _ in good]
    rows = spark.createDataFrame(good + bad + [(5000, None, None), (5001, "", None)], "doc_id long, text string, label int")
    voters = quality.fit(rows.where("doc_id % 3 != 0"), rows.select("doc_id", "label"))
    found = rows.select("label", quality.score(rows["text"], voters).alias("score")).collect()
    assert all(0 <= r.score <= 1 for r in found)
    judged = [r for r in found if r.label is not None]
    assert sum((r.score >= 0.7) == r.label for r in judged) >= 0.95 * len(judged)


def test_bitmaps_differ_no_more_than_their_sets():
    rng = np.random.default_rng(5)
    sets = [np.unique(rng.integers(0, 3000, n).astype(np.uint64)) for n in (0, 1, 9, 200, 210, 2500)]
    bitmaps = [np.array(b, np.int64) for b in similar_documents.parity_bitmaps(sets).to_pylist()]
    for x, a in zip(sets, bitmaps):
        for y, b in zip(sets, bitmaps):
            assert np.unpackbits((a ^ b).view(np.uint8)).sum() <= len(np.setxor1d(x, y))
    assert len(similar_documents.parity_bitmaps([])) == 0
