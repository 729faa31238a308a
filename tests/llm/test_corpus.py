"""Every corpus operator on a few hand-made documents, against plain Python versions. All texts
here are made up for the tests."""

from __future__ import annotations

import os
import random
from pathlib import Path

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from feedpulse.llm import byte_bpe, decontaminate, jaccard_join, language, line_dedup
from feedpulse.llm import nearest, token_files, tool_calls, toxicity, window_dedup
from feedpulse.session import checkpoint_root

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, key string, tokens int, runs int"
TOKENIZERS = os.environ["TOKENIZER_DIR"]


def _prose(seed: int, words: int) -> str:
    rng = random.Random(seed)
    return " ".join("".join(rng.choices("abcdeghilmnorstu", k=rng.randint(2, 8))) for _ in range(words))


BASE = _prose(1, 60)
TEXTS = [
    (1, BASE), (2, BASE), (3, BASE.replace(" ", "  ")), (4, BASE.rsplit(" ", 1)[0] + " changed"),
    (5, _prose(2, 20) + "\n" + " ".join(BASE.split()[:30]) + "\n" + _prose(3, 20)),
    (6, ""), (7, None), (8, "   \n\t"), (9, "one two"), (10, "one two"), (11, "Größe naïve 日本 🙂"), (12, "x" * 5000),
    (13, _prose(4, 3000)), (13, _prose(4, 3000)), (None, BASE), (None, None),
]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, t, "en", None, len(t or ""), "clash", 1, None) for i, t in TEXTS]
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def no_docs(spark):
    return spark.createDataFrame([], SCHEMA)


def test_windows_of_earlier_documents_go(docs, no_docs):
    first: dict[tuple, int] = {}
    words = {i: (t or "").encode().split() for i, t in TEXTS if i is not None}
    for i in sorted(words):
        for p in range(len(words[i]) - 12):
            first.setdefault(tuple(words[i][p : p + 13]), i)
    found = window_dedup.drop_repeated_windows(docs).collect()
    assert len(found) == len(TEXTS)
    for row in found:
        if row["doc_id"] is None:
            assert row["n_removed"] == 0
            continue
        own = words[row["doc_id"]]
        covered = {q for p in range(len(own) - 12) if first[tuple(own[p : p + 13])] < row["doc_id"] for q in range(p, p + 13)}
        assert bytes(row["kept"]) == b" ".join(w for q, w in enumerate(own) if q not in covered)
    assert window_dedup.drop_repeated_windows(no_docs).count() == 0


@pytest.mark.parametrize("chunk, overlap", [(32_768, 1_024), (64, 32), (200, 200)])
def test_bpe_is_the_same_in_chunks_and_decodes(spark, docs, no_docs, chunk, overlap):
    path = f"{TOKENIZERS}/{byte_bpe.RANKS_FILE}"
    whole = byte_bpe._encoding(byte_bpe.read_ranks(path))
    encoded = byte_bpe.encode_texts(docs, path, chunk, overlap)
    ranks = spark.sparkContext.broadcast(byte_bpe.read_ranks(path))
    rows = encoded.withColumn("back", byte_bpe.decode_tokens(F.col("tokens"), ranks)).collect()
    assert len(rows) == len(TEXTS)
    for row in rows:
        assert row["tokens"] == whole.encode_ordinary(row["text"] or "")
        assert bytes(row["back"]).decode() == (row["text"] or "")
    assert byte_bpe.encode_texts(no_docs, path).count() == 0


@pytest.mark.parametrize("size, percent", [(3, 90), (5, 80)])
def test_similar_documents_are_linked(docs, no_docs, size, percent):
    sets = {}
    for i, text in TEXTS:
        words = (text or "").lower().encode().split()
        if i is not None:
            sets[i] = {tuple(words[p : p + size]) for p in range(max(1, len(words) - size + 1))} if words else set()
    root = {i: i for i in sets}
    for i in sorted(sets):
        for j in sorted(sets):
            if j < i and sets[i] and 100 * len(sets[i] & sets[j]) >= percent * len(sets[i] | sets[j]):
                old, new = max(root[i], root[j]), min(root[i], root[j])
                root = {k: new if v == old else v for k, v in root.items()}
    found = {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in jaccard_join.similar_groups(docs, size, percent).collect()}
    assert found == {i: (len(sets[i]), root[i]) for i in sets}
    assert jaccard_join.similar_groups(no_docs).count() == 0


def test_links_among_many_pages_of_two_templates(spark):
    """Pages that share most words with each other: links within a template, none between them, and
    one chain of pages that only reach each other step by step."""
    rng = random.Random(8)
    pages = {}
    for template in range(2):
        words = _prose(700, 40).split() + _prose(701 + template, 12).split()
        for i in range(400):
            page = list(words)
            page[rng.randrange(52)] = f"own{i}"
            pages[1_000 * template + i] = page
    chain = _prose(710, 60).split()
    for i in range(8):
        chain = [*chain[:5 * i], f"step{i}", *chain[5 * i + 1 :]]
        pages[5_000 + i] = chain
    sets = {i: {tuple(p[j : j + 3]) for j in range(len(p) - 2)} for i, p in pages.items()}
    root = {i: i for i in sets}

    def find(i):
        while root[i] != i:
            i = root[i]
        return i

    for i in sets:
        for j in sets:
            if j < i and 100 * len(sets[i] & sets[j]) >= 80 * len(sets[i] | sets[j]):
                one, two = sorted((find(i), find(j)))
                root[two] = one
    docs = spark.createDataFrame([(i, " ".join(p)) for i, p in pages.items()], "doc_id long, text string")
    found = {r["doc_id"]: r["component_id"] for r in jaccard_join.similar_groups(docs, 3, 80).collect()}
    assert found == {i: find(i) for i in sets}


def test_texts_that_only_share_passages_take_little_room(spark):
    """Each passage stands in two texts, yet few of these are copies: the tokens of the others are not
    laid side by side, which would take more room than the texts."""
    passages = [_prose(800 + i, 700) for i in range(201)]
    rows = [(i, f"{passages[i]} {passages[i + 1]}") for i in range(200)]
    rows += [(1_000 + i, rows[i][1] + " end") for i in (3, 14)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    kept = Path(checkpoint_root(spark).removeprefix("file://"), "feedpulse")
    before = set(kept.glob("groups-*"))
    found = {r["doc_id"]: r["component_id"] for r in jaccard_join.similar_groups(docs, 3, 90).collect()}
    assert found == {i: i % 1_000 for i, _ in rows}
    taken = sum(f.stat().st_size for folder in set(kept.glob("groups-*")) - before for f in folder.glob("*.parquet"))
    assert 0 < taken < sum(len(text) for _, text in rows) / 10


def test_parity_bits_never_rule_out_a_link():
    rng = np.random.default_rng(5)
    for n in (1, 9, 60, 64, 65, 129, 1_000, 1_030):
        for percent in (80, 90, 99):
            tokens = rng.integers(0, 2**64, 2 * n, dtype=np.uint64)
            for own in range(n // 4 + 1):
                for a, b in ((tokens[:n], tokens[own:n]), (tokens[:n], tokens[own : n + own])):
                    common = len(np.intersect1d(a, b))
                    if 100 * common >= percent * (len(a) + len(b) - common):
                        one, two = ((len(s), jaccard_join.parity_bits(s)) for s in (a, b))
                        assert jaccard_join.may_link([one], [two], percent)
                        assert jaccard_join.may_link([two], [one], percent)
            far = [(n, jaccard_join.parity_bits(s)) for s in (tokens[:n], tokens[n:])]
            assert n < 60 or not jaccard_join.may_link(far[:1], far[1:], percent)


def test_a_repeated_id_loses_no_other_text(spark):
    """Made-up rows that repeat an id: only the text that an earlier document holds goes."""
    copied, own = _prose(720, 60), _prose(721, 60)
    docs = spark.createDataFrame([(1, copied), (2, copied), (2, own), (2, own)], "doc_id long, text string")
    left = sorted((r["doc_id"], r["n_removed"], bytes(r["kept"]).decode()) for r in window_dedup.drop_repeated_windows(docs).collect())
    assert left == [(1, 0, copied), (2, 0, own), (2, 0, own), (2, 60, "")]
    kept = corpus_pipeline.keep_one_of_similar(spark, docs, "").collect()
    assert sorted(map(tuple, kept)) == sorted([(1, copied), (2, own), (2, own)])


def test_line_blocks_of_earlier_documents_go(spark, no_docs):
    a, b, c, d = (_prose(20 + i, 8) for i in range(4))
    rows = [(1, f"{a}\n{b}\nyes\n{c}"), (2, f"{d}\n{a}\n{b}\nyes\n{c}"), (3, "yes\nno"), (4, f"{a}\n{a}"), (5, None), (5, ""), (None, a)]
    docs = spark.createDataFrame(rows, "doc_id long, text string").withColumn("line", F.lit("clash"))
    found = line_dedup.drop_repeated_lines(docs).collect()
    # Lines match one to one, so the second copy in document 4 has no counterpart.
    assert {(r["doc_id"], r["text"]) for r in found} == {
        (1, rows[0][1]), (2, d), (3, "yes\nno"), (4, a), (5, None), (5, ""), (None, a)
    }
    assert line_dedup.drop_repeated_lines(no_docs).count() == 0


def _texts_left(spark, rows):
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    return {r["doc_id"]: r["text"] for r in line_dedup.drop_repeated_lines(docs).collect()}


@pytest.mark.parametrize("copies", [1, 30])
def test_blocks_of_short_lines_go(spark, copies):
    verse = "\n".join(_prose(i, 2) for i in range(200, 208))
    headed = f"Part one\n\n{_prose(30, 9)}\n\nNotes\n\nPart two\n\n{_prose(31, 9)}\n\nThe end"
    rows = [(1, verse), (2, headed), (3, f"Notes\n{_prose(32, 9)}\nThe end")]
    rows += [(10 + i, f"own {i}\n\n{verse}\nlast {i}") for i in range(copies)] + [(50 + i, headed) for i in range(copies)]
    left = _texts_left(spark, rows)
    assert [left[i] for i in (1, 2, 3)] == [text for _, text in rows[:3]]
    for i in range(copies):
        assert left[10 + i] == f"own {i}\n\nlast {i}" and left[50 + i] == ""


@pytest.mark.parametrize("verses", [3, 80])
def test_refrains_go_with_their_block(spark, verses):
    refrain, *lines = (_prose(300 + i, 8) for i in range(verses + 1))
    song = "\n".join(f"{line}\n{refrain}" for line in lines)
    left = _texts_left(spark, [(1, f"{refrain}\n{_prose(299, 8)}\n{song}"), (2, f"{_prose(298, 8)}\n{song}")])
    assert left[2] == _prose(298, 8)


def test_every_earlier_document_is_a_source(spark):
    lines = [_prose(400 + i, 8) for i in range(6)]
    block = "\n".join(lines)
    left = _texts_left(spark, [(1, "\n".join(lines[::-1])), (2, block), (3, block), (4, f"{_prose(399, 8)}\n{block}")])
    assert left[3] == "" and left[4] == _prose(399, 8) and len(left[2].split("\n")) == 5


@pytest.mark.parametrize("holders", [1, 2, 20, 21, 200])
def test_the_number_of_holders_changes_nothing(spark, holders):
    often, x, y, own = (_prose(500 + i, 8) for i in range(4))
    source = f"{often}\n{x}\n{y}"
    left = _texts_left(spark, [(i, source) for i in range(holders)] + [(1_000, f"{often}\n{y}\n{own}\n{often}\n{x}")])
    assert left[0] == source and all(left[i] == "" for i in range(1, holders))
    # Lines go one to one and in the source's order, so a second copy and a line out of order stay.
    assert left[1_000] == f"{y}\n{own}\n{often}" or left[1_000] == f"{often}\n{y}\n{own}"


def test_blocks_match_a_plain_comparison(spark):
    """Few documents of few lines, in any order and number, against patience diff of whole texts."""
    rng = random.Random(11)
    lines = [_prose(600 + i, 6) for i in range(12)]
    docs = {0: lines[:6], 1: lines[6:]}
    docs |= {i: rng.sample(lines, rng.randint(1, 8)) for i in range(2, 30)}
    left = _texts_left(spark, [(i, "\n".join(text)) for i, text in docs.items()])
    for i, text in docs.items():
        runs = [(j, j + size) for size in (1, 2) for j in range(len(text) - size + 1)]
        holds = lambda k, run: any(docs[k][m : m + len(run)] == run for m in range(len(docs[k])))
        first = {run: next(k for k in sorted(docs) if holds(k, text[slice(*run)])) for run in runs}
        gone = set()
        for source in {k for k in first.values() if k < i}:
            both = {j for run, k in first.items() if k == source for j in range(*run)}
            there = [line for line in docs[source] if line in {text[j] for j in both}]
            own = sorted(both)
            gone |= {own[a] for a, _ in line_dedup.patience([text[j] for j in own], there)}
        assert left[i] == "\n".join(line for j, line in enumerate(text) if j not in gone)


def test_patience_aligns_equal_lines_in_order():
    rng = random.Random(9)
    for _ in range(500):
        one, two = (rng.choices(range(rng.randint(1, 9)), k=rng.randint(0, 14)) for _ in range(2))
        pairs = line_dedup.patience(one, two)
        assert all(one[i] == two[j] for i, j in pairs) and bool(pairs) == bool(set(one) & set(two))
        assert all(a < c and b < d for (a, b), (c, d) in zip(pairs, pairs[1:]))
    # A line that both have once anchors the rest, though a longer match would leave it out.
    assert line_dedup.patience(list("xabab"), list("ababx"))[0] == (0, 4)


def test_masks_find_every_allowed_substitution():
    from itertools import combinations

    size = decontaminate.WINDOW_WORDS
    for changed in combinations(range(size), decontaminate.SUBSTITUTED):
        assert any(
            all(bit == "0" or at + i not in changed for i, bit in enumerate(mask))
            for mask in decontaminate.MASKS for at in range(size - len(mask) + 1)
        )


def test_benchmark_passages_are_found(spark, docs, no_docs):
    item = _prose(50, 30).split()
    changed = [w if i % 5 else "other" for i, w in enumerate(item)]
    leak = [(100, _prose(51, 50) + " " + " ".join(item).upper() + "!"), (101, " ".join(changed)), (102, " ".join(item[:8]))]
    texts = docs.select("doc_id", "text").union(spark.createDataFrame(leak, "doc_id long, text string"))
    bench = spark.createDataFrame([(1, " ".join(item)), (2, None), (None, BASE), (3, "the end")], "item_id long, text string")
    assert {(r["doc_id"], r["item_id"]) for r in decontaminate.find_leaks(texts, bench).collect()} == {(100, 1), (101, 1)}
    assert decontaminate.find_leaks(no_docs, bench).count() == 0
    assert decontaminate.find_leaks(texts, bench.limit(0)).count() == 0


def test_token_files_read_back(spark, docs, no_docs, scratch):
    from tokenizers import Tokenizer

    path = f"{TOKENIZERS}/{token_files.TOKENIZER_FILE}"
    tokenizer = Tokenizer.from_file(path)
    token_files.write_tokens(docs, f"{scratch}/a", path)
    tokens = token_files.with_starts(token_files.read_tokens(spark, f"{scratch}/a"), f"{scratch}/a")
    rows = sorted(tokens.collect(), key=lambda r: r["start"])
    start, expected = 0, {}
    for i, text in TEXTS:
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, token_files.END_ID]
        expected.setdefault(i, []).append(b"".join(x.to_bytes(4, "little") for x in ids))
    assert [r["doc_id"] or 0 for r in rows] == sorted(i or 0 for i, _ in TEXTS)
    for row in rows:
        assert row["start"] == start and bytes(row["ids"]) in expected[row["doc_id"]]
        start += row["n_tokens"]
    token_files.write_tokens(no_docs, f"{scratch}/b", path)
    assert token_files.read_tokens(spark, f"{scratch}/b").count() == 0


def test_huffman_codes_keep_to_the_limit():
    lengths = token_files.code_lengths({i: 2 ** min(i, 60) for i in range(60)}, 8)
    assert max(lengths.values()) <= 8 and sum(2.0**-n for n in lengths.values()) <= 1


def test_neighbours_match_brute_force(spark):
    rng = random.Random(5)
    rows = [(i, [rng.gauss(i % 4, 0.3) for _ in range(8)]) for i in range(300)]
    rows += [(300 + i, rows[0][1]) for i in range(20)]
    odd = [(400, None), (500, [0.0] * 8), (600, [None] * 8), (700, [float("nan")] * 8), (None, rows[1][1]), (800, [1.0])]
    vectors = spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>")
    found: dict[int, list] = {}
    for r in sorted(nearest.nearest_neighbours(vectors, F.col("vec_id") % 10 == 0).collect(), key=lambda r: r["rank"]):
        found.setdefault(r["query_id"], []).append(r["vec_id"])
    hits = 0
    for query, vector in rows[::10]:
        others = sorted((sum((x - y) ** 2 for x, y in zip(v, vector)), i) for i, v in rows if i != query)
        assert len(found[query]) == 10
        hits += len({i for _, i in others[:10]} & set(found[query]))
    assert set(found) == {i for i, _ in rows[::10]} and hits >= 0.9 * 10 * len(found)
    assert found[0] == list(range(300, 310))
    assert nearest.nearest_neighbours(vectors.limit(0), F.lit(True)).count() == 0


def test_repeated_vectors_count_once(spark, monkeypatch):
    rng = random.Random(7)
    rows = [(i, [rng.gauss(i % 5, 0.2) for _ in range(6)]) for i in range(400)]
    vectors = spark.createDataFrame(rows + rows[:60] * 3 + [(0, rows[7][1])], "vec_id long, embedding array<double>")
    monkeypatch.setattr(nearest, "SLICE_VECTORS", 20)  # more regions, slices and blocks, as in a large table
    monkeypatch.setattr(nearest, "BLOCK_QUERIES", 5)
    found = nearest.nearest_neighbours(vectors, F.col("vec_id") % 20 == 0, 5).collect()
    hits = 0
    for query in range(0, 400, 20):
        own = sorted((r["rank"], r["vec_id"]) for r in found if r["query_id"] == query)
        if query == 0:  # this id has two vectors, each with neighbours of its own
            assert [rank for rank, _ in own] == [1, 1, 2, 2, 3, 3, 4, 4, 5, 5]
            continue
        assert [rank for rank, _ in own] == [1, 2, 3, 4, 5] and len({i for _, i in own}) == 5
        others = sorted((sum((x - y) ** 2 for x, y in zip(v, rows[query][1])), i) for i, v in rows if i != query)
        hits += len({i for _, i in others[:5]} & {i for _, i in own})
    assert hits >= 0.9 * 5 * 19


@pytest.mark.parametrize("crowd", [0, 600])
def test_isolated_vectors_have_all_their_neighbours(spark, crowd):
    rng = random.Random(6)
    rows = [(i, [rng.gauss(0, 40) for _ in range(8)]) for i in range(9 if crowd == 0 else 30)]
    rows += [(100 + i, [rng.gauss(i % 3, 0.01) for _ in range(8)]) for i in range(crowd)]
    vectors = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    found: dict[int, set] = {i: set() for i in range(9)}
    for r in nearest.nearest_neighbours(vectors, F.col("vec_id") < 9).collect():
        found[r["query_id"]].add(r["vec_id"])
    hits = 0
    for query, near in found.items():
        others = sorted((sum((x - y) ** 2 for x, y in zip(v, rows[query][1])), i) for i, v in rows if i != query)
        assert len(near) == min(10, len(others))
        hits += len({i for _, i in others[:10]} & near)
    assert hits >= 0.9 * sum(map(len, found.values()))


def test_classifiers_on_held_out_documents(spark, data_root, docs):
    folder = f"{data_root}/sf0.01"
    known = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "lang")
    right = language.languages(spark, folder).where("held_out").join(known, "doc_id")
    assert right.select(F.avg((F.col("lang") == F.col("lang_pred")).cast("int"))).first()[0] > 0.97
    labels = spark.read.parquet(f"{folder}/labels.parquet")
    scored = toxicity.toxicity(spark, folder).where("held_out").join(labels, "doc_id")
    assert scored.select(F.avg((F.col("toxic") == F.col("predicted")).cast("int"))).first()[0] > 0.9
    nothing = docs.select(language.predict_language(F.col("text"), None)["lang"].alias("lang"))
    assert {r["lang"] for r in nothing.collect()} == {language.UNDETERMINED}


def test_lexicon_folds_and_spares():
    lexicon = toxicity.Lexicon({"idiot": 5.0, "trash": 5.0}, ("trash can",), (-3.0, 1.0, 1.0))
    matcher = toxicity.automaton(lexicon)
    score = lambda text: toxicity.features(toxicity.fold(text), matcher)[0]
    assert score("You 1D10T") == score("an іdiоt") == score("idiots") > 0
    assert score("the trash can") == score("videotrash") == score(None) == score("") == 0


def test_exception_phrases_are_learned():
    """Texts made up for the test: an insult that is harmless in one phrase."""
    other = lambda i: _prose(800 + i, 6)
    rows = [(f"{other(i)} you are trash {other(i + 50)}", 1) for i in range(30)]
    rows += [(f"{other(i)} the trash can {other(i + 90)}", 0) for i in range(100, 106)] + [(other(i), 0) for i in range(200, 400)]
    lexicon = toxicity.learn_lexicon(rows)
    assert "trash" in lexicon.weights and "trash can" in lexicon.exceptions
    matcher = toxicity.automaton(lexicon)
    score = lambda text: toxicity.features(toxicity.fold(text), matcher)[0]
    assert score("What TR4SH!") > 0 == score("Put it into the trash can.")


def test_no_labels_and_no_documents(spark, no_docs):
    labels = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    lexicon = toxicity.lexicon_from_labels(no_docs, labels)
    assert no_docs.select(toxicity.toxicity_score(F.col("text"), lexicon)).count() == 0


def test_tool_calls_are_linked_and_checked(spark):
    schema = "conv_id long, turn long, role string, text string, tool_calls array<struct<id:string,name:string,arguments:string>>, tool_call_id string"
    rows = [
        (1, 1, "tool", "early", None, "a"), (1, 2, "assistant", None, [("a", "add", '{"y":1, "x":2}'), ("b", "add", '{"x":"2"}')], None),
        (1, 3, "user", "thanks", None, None), (1, 4, "tool", "lost", None, "z"), (2, 1, "assistant", "é", [("a", "add", '{"x":1}')], None),
        (None, None, None, None, None, None),
    ]
    tools = {"add": {"type": "object", "properties": {"x": {"type": "integer"}}, "required": ["x"]}}
    found = tool_calls.link_tool_calls(spark.createDataFrame(rows, schema), tools).where("conv_id = 1").orderBy("at")
    assert [(r["turn"], r["call_id"], r["status"]) for r in found.collect()] == [
        (2, None, "ok"), (2, "a", "ok"), (1, "a", "ok"), (2, "b", "invalid"), (3, None, "ok"), (4, "z", "orphan"),
    ]
    assert found.collect()[1]["json"] == '{"arguments":{"x":2,"y":1},"id":"a","name":"add","type":"call"}'


def test_only_the_first_call_of_an_identifier_is_answered(spark):
    schema = "conv_id long, turn long, role string, text string, tool_calls array<struct<id:string,name:string,arguments:string>>, tool_call_id string"
    call = ("a", "add", "{}")  # made up for the test, as are the turns
    rows = [(1, 1, "assistant", None, [call, call], None), (1, 2, "tool", "3", None, "a"), (1, 3, "assistant", None, [call], None)]
    found = tool_calls.link_tool_calls(spark.createDataFrame(rows, schema), {"add": {}}).where("call_id = 'a'").orderBy("at")
    assert [(r["turn"], r["status"]) for r in found.collect()] == [(1, "ok"), (2, "ok"), (1, "unanswered"), (3, "unanswered")]


CALLS = "conv_id long, turn long, role string, text string, tool_calls array<struct<id:string,name:string,arguments:string>>, tool_call_id string"


def test_odd_arguments_are_checked(spark):
    """Arguments made up for the test: types given as a list, numbers that are no JSON, broken text."""
    tools = {"find": {"type": ["object", "null"], "properties": {"q": {"type": ["string", "null"]}, "n": {"type": "integer"}, "z": {"type": "odd"}}}}
    cases = {
        '{"q":null,"n":2.0}': ("ok", '{"n":2.0,"q":null}'), "null": ("ok", "null"), '{"q":1}': ("invalid", '{"q":1}'),
        '{"q":"\\ud83d"}': ("ok", '{"q":"\\ud83d"}'), '{"n":NaN}': ("invalid", '"{\\"n\\":NaN}"'), '{"n":1e999}': ("invalid", '"{\\"n\\":1e999}"'),
        '{"n":true}': ("invalid", '{"n":true}'), '{"z":1}': ("invalid", '{"z":1}'), "[" * 5_000 + "]" * 5_000: ("invalid", None), "": ("invalid", '""'),
    }
    rows = [(i, 1, "assistant", None, [("a", "find", text)], None) for i, text in enumerate(cases)]
    rows += [(i, 2, "tool", "done", None, "a") for i in range(len(cases))]
    found = tool_calls.link_tool_calls(spark.createDataFrame(rows, CALLS), tools).where("call_id = 'a'").collect()
    json_of = {(r["conv_id"], r["turn"]): (r["status"], r["json"]) for r in found}
    for i, (status, written) in enumerate(cases.values()):
        assert json_of[i, 1][0] == json_of[i, 2][0] == status
        assert written is None or json_of[i, 1][1] == f'{{"arguments":{written},"id":"a","name":"find","type":"call"}}'


def test_linking_matches_a_plain_version(spark):
    """Made-up logs with repeated, missing and early identifiers."""
    rng = random.Random(12)
    rows = []
    for conv in range(40):
        for turn in range(rng.randint(1, 12)):
            kind, name = rng.choice(["call", "result", "plain"]), rng.choice("abc")
            calls = [(name, "f", rng.choice(["{}", "[", "1"])) for name in rng.choices("abc", k=rng.randint(0, 3))] if kind == "call" else None
            rows.append((conv, turn, "tool" if kind == "result" else "assistant", str(turn), calls, name if kind == "result" else None))
    expected = []
    for conv in range(40):
        own, placed = [r for r in rows if r[0] == conv], []
        calls = [(turn, place, *call) for _, turn, _, _, made, _ in own for place, call in enumerate(made or [], 1)]
        first = {name: (turn, place, text == "{}") for turn, place, name, _, text in reversed(calls)}
        answered = {r[5] for r in own if r[2] == "tool"}
        for turn, place, name, _, text in calls:
            known = first[name][:2] == (turn, place) and name in answered
            placed.append(((turn, place, -1), turn, name, "invalid" if text != "{}" else "ok" if known else "unanswered"))
        for _, turn, role, _, _, name in own:
            call = first.get(name) if role == "tool" else None
            status = "ok" if role != "tool" or call and call[2] else "invalid" if call else "orphan"
            placed.append((((*call[:2], turn) if call else (turn, 0, turn if role == "tool" else -1)), turn, name, status))
        expected += [(conv, *row[1:]) for row in sorted(placed)]
    found = tool_calls.link_tool_calls(spark.createDataFrame(rows, CALLS), {"f": {"type": "object"}}).orderBy("conv_id", "at")
    assert [(r["conv_id"], r["turn"], r["call_id"], r["status"]) for r in found.collect()] == expected
    assert tool_calls.link_tool_calls(spark.createDataFrame([], CALLS), {}).count() == 0


def test_pipeline_keeps_its_columns(spark, docs, data_root):
    for name, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, docs, f"{data_root}/sf0.001")
        assert kept.columns == docs.columns, name
        assert 0 < kept.count() <= len(TEXTS)


def test_whole_pipeline(spark, tmp_path):
    """Made-up documents, one for each reason to go, and what the last stage makes of the others."""
    clean = [_prose(900 + i, 80) for i in range(6)]
    item = _prose(950, 40)
    texts = {1: clean[0], 2: clean[0], 3: f"{clean[1]}\n{clean[2]}", 4: f"{clean[3]}\n{clean[1]}", 5: f"{clean[4]} {item}", 6: clean[5], 7: None}
    texts[8] = clean[5].rsplit(" ", 1)[0] + " changed"
    toxic = {20 + i: f"{_prose(960 + i, 9)} you idiot {_prose(990 + i, 9)}" for i in range(40)}
    harmless = {80 + i: _prose(1_100 + i, 30) for i in range(80)}
    rows = [(i, t, "en", None, len(t or "")) for i, t in (texts | toxic | harmless).items()]
    spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long").write.parquet(f"{tmp_path}/documents.parquet")
    labels = [(i, 1, int(i in toxic)) for i in (*toxic, *harmless)]
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    kept = corpus_pipeline.run(spark, str(tmp_path))
    assert kept.columns == ["doc_id", "lang", "source", "tokens"]
    encoding = byte_bpe._encoding(byte_bpe.read_ranks(f"{TOKENIZERS}/{byte_bpe.RANKS_FILE}"))
    found = {r["doc_id"]: encoding.decode(r["tokens"]) for r in kept.collect()}
    expected = {1: clean[0], 3: texts[3], 4: clean[3], 6: clean[5], 7: ""}  # 4 loses the line that 3 holds
    assert found == expected | harmless
