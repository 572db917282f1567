"""Corpus operators against brute force, exact round trips and held-out rows.

All texts are made up for the tests; some are damaged on purpose.
"""

from __future__ import annotations

import os
import random
import re
import tracemalloc
from types import SimpleNamespace

import numpy as np
import pyarrow as pa
import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from pyspark.sql import functions as F
from corpus_pipeline import in_a_known_language, without_repeated_lines
from walletlens.llm import language, neighbour_graph, packing, worker_memory
from walletlens.llm.byte_tokens import ByteTokens
from walletlens.llm.chat import training_windows, window_digests
from walletlens.llm.fingerprints import likeness, text_fingerprints
from walletlens.llm.language import language_of, reference_texts
from walletlens.llm.line_spread import without_boilerplate
from walletlens.llm.near_duplicates import _counted_ngrams, _crowded_links, near_duplicate_groups, tree_links
from walletlens.llm.neighbour_graph import nearest_vectors, neighbour_index
from walletlens.llm.packing import packed_sequences
from walletlens.llm.piece_codec import decode_pieces, encode_pieces
from walletlens.llm.pieces import WordMemory, tokenizer_bytes
from walletlens.llm.quality import fit_quality, good_given_votes, quality_score
from walletlens.llm.shingles import shingle_sets
from walletlens.llm.token_counts import prefix_token_counts, token_budget

ODD = [None, "", " ", "  a   b ", "a\n\n b\t", "é日本 \U0001f600", "x" * 3000, "<|endoftext|> </s>", "one two\none two"]


@pytest.fixture(scope="module")
def texts(spark):
    rng = random.Random(7)
    words = ["".join(rng.choice("abcdeéT") for _ in range(rng.randint(1, 8))) for _ in range(300)]
    made = [" ".join(rng.choice(words) for _ in range(rng.choice([1, 3, 5, 40, 200]))) for _ in range(40)]
    return [*ODD, *made, made[-1], made[-1] + " more"]


@pytest.fixture(scope="module")
def docs(spark, texts):
    rows = [(i, t, "en", f"s{i % 7}", "clash") for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, key string")


def test_pieces_and_counts_equal_the_library(docs, texts):
    model = tokenizer_bytes(None, "piece_bpe_32k.model")
    library = SentencePieceProcessor(model_proto=model)
    columns = [encode_pieces(F.col("text"), model).alias("ids"), prefix_token_counts(F.col("text"), model).alias("counts"), token_budget(F.col("text"), model, 10).alias("budget")]
    rows = docs.select("doc_id", *columns).withColumn("back", decode_pieces(F.col("ids"), model)).collect()
    for r in rows:
        text = texts[r["doc_id"]] or ""
        assert r["ids"] == library.encode(text) and r["back"] == text
        assert r["budget"]["n_tokens"] == len(r["ids"])
        assert len(r["counts"]) == len(text)
        assert r["budget"]["fitting_chars"] == max((i for i, n in enumerate(r["counts"], 1) if n <= 10), default=0)
        for end in {1, len(text) // 2, len(text)} - {0}:
            if end <= len(text):
                assert r["counts"][end - 1] == len(library.encode(text[:end]))


def test_fingerprints_ignore_order_and_rate_likeness(spark):
    words = " ".join(map(str, range(400)))
    rows = [(1, f"a b\n{words}"), (2, f"{words}\na b"), (3, f"a b\n{words} x"), (4, "b a"), (5, None), (6, "")]
    found = text_fingerprints(spark.createDataFrame(rows, "id long, text string"), ["id"]).orderBy("id").collect()
    prints = [r["fingerprint"] for r in found]
    assert prints[0] == prints[1] and prints[4] == prints[5] and len(set(prints)) == 4
    pairs = spark.createDataFrame([(found[0]["lanes"], found[2]["lanes"], found[3]["lanes"])], "a array<long>, b array<long>, c array<long>")
    near, far = pairs.select(likeness(F.col("a"), F.col("b")), likeness(F.col("a"), F.col("c"))).first()
    assert near > 0.9 and far < 0.4


def _groups(texts, words, percent):
    """Smallest index reachable through similar texts, by comparing all pairs."""
    sets = []
    for t in texts:
        found = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), t or ""))
        runs = {tuple(found[i : i + words]) for i in range(len(found) - words + 1)}
        sets.append(runs or ({tuple(found)} if found else set()))
    group = list(range(len(texts)))
    for _ in texts:
        for i, a in enumerate(sets):
            for j, b in enumerate(sets):
                if a and b and 100 * len(a & b) >= percent * len(a | b):
                    group[i] = min(group[i], group[j])
    return group


def test_near_duplicates_equal_all_pairs(docs, texts):
    rows = near_duplicate_groups(docs, words=4, percent=85).collect()
    assert [r["component_id"] for r in sorted(rows)] == _groups(texts, 4, 85)


def test_near_duplicates_among_texts_with_a_common_passage(spark):
    rng = random.Random(5)
    passage = " ".join(str(rng.randrange(10_000)) for _ in range(60))
    own = [" ".join(str(rng.randrange(10_000)) for _ in range(60)) for _ in range(45)]
    made = [f"{t} {passage}" for t in own] + [f"{t} {passage} end" for t in own[:8]]
    rows = near_duplicate_groups(spark.createDataFrame(list(enumerate(made)), "doc_id long, text string")).collect()
    assert [r["component_id"] for r in sorted(rows)] == _groups(made, 5, 80) == [*range(45), *range(8)]


def test_a_common_passage_alone_links_no_texts(spark):
    passage = " ".join(f"shared{i}" for i in range(40))
    own = [" ".join(f"own{t}x{i}" for i in range(120)) for t in range(20)]
    rows = [(t, f"{passage} {words}") for t, words in enumerate(own)] + [(99, f"{passage} {own[7]} end")]
    links = _crowded_links(spark.createDataFrame(rows, "node long, text string"), 5, 80)
    assert [tuple(r) for r in links.collect()] == [(7, 99)]


def test_ngrams_of_crowded_texts_are_hashed_once(spark):
    texts = spark.createDataFrame([(1, "one two three four five"), (2, "one two")], "node long, text string")
    often = _counted_ngrams(texts, 2, 80).groupBy("ngram").count()
    assert often._jdf.queryExecution().executedPlan().toString().count("ArrowEvalPython [") == 1


def test_tree_links_connect_what_all_pairs_connect():
    rng = random.Random(3)
    base = [[rng.choice("abcdefgh") + rng.choice("xyz") for _ in range(30)] for _ in range(5)]
    made = [" ".join(rng.choice("pqr") if rng.random() < 0.04 else w for w in rng.choice(base)) for _ in range(60)]
    parent = list(range(60))
    for a, b in tree_links(shingle_sets(made, 3), 60):
        low, high = sorted((parent[a], parent[b]))
        parent = [low if p == high else p for p in parent]
    assert parent == _groups(made, 3, 60)


def test_packing_holds_every_token_once(docs, texts):
    vocabulary = tokenizer_bytes(None, "byte_bpe_50k.json")
    coder, pieces = ByteTokens(vocabulary), packed_sequences(docs, vocabulary, window=64).collect()
    for i, t in enumerate(texts):
        own = sorted((p for p in pieces if p["doc_id"] == i), key=lambda p: p["start"])
        assert [x for p in own for x in p["ids"]] == [*coder.encode(t or "").tolist(), 0]
    sizes = {}
    for p in pieces:
        sizes[p["sequence_id"]] = sizes.get(p["sequence_id"], 0) + p["length"]
    assert all(n <= 64 and n & (n - 1) == 0 for n in sizes.values())


def test_weighing_many_texts_needs_little_memory():
    texts = [np.arange(i, i + 500, dtype=np.int32) for i in range(4000)]
    weights = packing._Weights(np.full(5000, 2), len(texts), 500 * len(texts))
    tracemalloc.start()
    found = weights.heaviest(texts)
    held = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert held < 30_000_000 and found[-1] == weights.heaviest(texts[-1:])[0]


@pytest.mark.parametrize("files", [1, 12])
def test_like_documents_share_sequences_however_the_files_are_split(spark, files):
    rng = random.Random(5)
    # Made-up subjects: each has 30 words of its own among 30 that all share.
    words = [["".join(rng.choice("bdfklmnprst") + rng.choice("aeiou") for _ in range(4)) for _ in range(30)] for _ in range(9)]
    rows = [(i, " ".join(rng.choice(words[i % 8] + words[8]) for _ in range(60))) for i in range(480)]
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(files)
    sequences = {}
    for r in packed_sequences(docs, tokenizer_bytes(None, "byte_bpe_50k.json")).collect():
        sequences.setdefault(r["sequence_id"], []).append(r["doc_id"] % 8)
    same = sum(max(map(s.count, s)) for s in sequences.values())
    assert same >= 0.85 * sum(map(len, sequences.values()))


def test_boilerplate_goes_and_copies_stay(spark):
    rows = [(i, f"s{i % 8}", f"own {i} start\nAll rights reserved\nown {i} end") for i in range(40)]
    rows += [(100 + i, f"s{i % 8}", "a copied text\nwith two lines") for i in range(40)] + [(None, None, None), (200, "s1", "")]
    found = without_boilerplate(spark.createDataFrame(rows, "doc_id long, source string, text string")).collect()
    by_id = {r["doc_id"]: r["text"] for r in found}
    assert len(found) == len(rows) and by_id[3] == "own 3 start\nown 3 end"
    assert by_id[100] == "a copied text\nwith two lines" and by_id[None] is None and by_id[200] == ""


def test_whole_footers_go_from_many_pages_of_few_templates(spark):
    footer = "\n".join(["Terms of use", "All rights reserved", "Cookie settings", "Contact us"])
    rows = [(i, f"s{i % 8}", f"page {i} says {i} and {i + 1}\nmore of {i} here {i}\nMenu {i % 8}\n{footer}") for i in range(800)]
    article = [f"sentence {k} of an article that many sites print" for k in range(12)]
    rows += [(1000 + i, f"s{i % 8}", "\n".join([*article, f"printed by {i}"])) for i in range(80)]
    found = without_boilerplate(spark.createDataFrame(rows, "doc_id long, source string, text string")).collect()
    by_id = {r["doc_id"]: (r["text"], r["removed_lines"]) for r in found}
    assert all(by_id[i] == (f"page {i} says {i} and {i + 1}\nmore of {i} here {i}\nMenu {i % 8}", 4) for i in range(800))
    assert all(by_id[r[0]] == (r[2], 0) for r in rows[800:])


def test_languages_of_held_out_texts(spark):
    rng = random.Random(5)
    parts = {"aa": ["ba", "ko", "ti", "ru"], "bb": ["esch", "ung", "keit", "ver"]}
    rows = [(i, k, " ".join("".join(rng.choices(parts[k], k=3)) for _ in range(30))) for i in range(60) for k in parts]
    table = spark.createDataFrame(rows, "id long, lang string, text string")
    references = reference_texts(table.where("id < 30"))
    assert table.where("id >= 30").where(language_of(F.col("text"), references)["lang_pred"] != F.col("lang")).count() == 0
    odd = spark.createDataFrame([(None,), ("12 !",)], "text string").select(language_of(F.col("text"), references).alias("x")).collect()
    assert [r["x"]["lang_pred"] for r in odd] == ["und", "und"] and reference_texts(table.where("false")) == ()


def test_every_labelled_language_has_a_reference_text(spark):
    rows = [("aa", f"{i} " + "ba ko " * 200_000) for i in range(3)] + [("bb", f"ung keit {i}") for i in range(50)] + [("cc", "123 x")]
    rows += [("dd", "ti ru " * 500_000)] * 3 + [("dd", "ver esch")]
    references = dict(reference_texts(spark.createDataFrame(rows, "lang string, text string")))
    assert set(references) == {"aa", "bb", "cc", "dd"} and "ver esch" in references["dd"]
    assert all(f"ung keit {i}" in references["bb"] for i in range(50))


def test_documents_without_any_label_stay(spark):
    rows = [(1, "some words", None), (2, "12 !", None), (3, None, None), (4, "日本", None)]
    kept = in_a_known_language(spark, spark.createDataFrame(rows, "doc_id long, text string, lang string"), "").collect()
    assert sorted(r["doc_id"] for r in kept) == [1, 4]


def test_quality_reads_all_of_a_text_without_blanks(spark):
    start, weights = "日本語" * 30, tuple(np.linspace(-5, 5, 513))
    made = spark.createDataFrame([(start + "語" * 60,), (start + "#1x" * 20,)], "text string")
    scores = {r[0] for r in made.select(quality_score(F.col("text"), weights)).collect()}
    assert len(scores) == 2


def test_quality_learns_from_votes(spark):
    good = good_given_votes([(1, 1, 1), (0, 0, 1), (0, 0, 0), (1, 1, None)], [900, 60, 30, 10])
    assert good[0] > 0.9 and good[3] > 0.9 and good[2] < 0.1
    rows = [(i, f"Plain text number {i} says something useful. It ends here.") for i in range(80)]
    rows += [(100 + i, f"BUY!! NOW!! {i}!! CHEAP!! DEAL!!") for i in range(20)]
    table = spark.createDataFrame(rows, "id long, text string")
    scored = table.select("id", quality_score(F.col("text"), fit_quality(table)).alias("score")).collect()
    assert all((r["score"] >= 0.5) == (r["id"] < 100) for r in scored)
    assert np.allclose(fit_quality(table.where("false")), 0)


def test_chat_windows_lose_and_repeat_nothing(spark):
    said = r"a \<|end|> b <| \\"
    rows = [(1, 0, "system", "be kind")] + [(1, t, ("user", "assistant")[t % 2 == 0], f"{said} {t}") for t in range(1, 60)] + [(None, None, None, None)]
    windows = training_windows(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string"), tokenizer_bytes(None, "byte_bpe_50k.json"), budget=200)
    found = {r["conv_id"]: r for r in window_digests(windows).collect()}
    assert found[1]["n_turns"] == 60 and found[None]["n_turns"] == 1
    assert found[1]["loss_chars"] == sum(len(r[3]) for r in rows if r[2] == "assistant")
    assert windows.where("conv_id = 1").count() > 3


def test_neighbours_equal_comparing_all(spark):
    rng = np.random.default_rng(4)
    made = rng.normal(size=(2500, 12)) * rng.uniform(0.5, 2, (2500, 1))
    made[100:160] = made[7]
    rows = [(i, v.tolist(), "clash") for i, v in enumerate(made)]
    rows += [rows[3], (9000, None, ""), (9001, [0.0] * 12, ""), (9002, [float("nan")] * 12, ""), (9003, [None] * 12, ""), (9004, [1.0], ""), (None, rows[0][1], "")]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>, block string")
    found = {}
    for r in nearest_vectors(neighbour_index(table), table.where("vec_id % 20 = 0")).orderBy("query_id", "rank").collect():
        found.setdefault(r["query_id"], []).append((r["vec_id"], r["score"]))
    assert set(found) == set(range(0, 2500, 20))
    hits = 0
    for q, near in found.items():
        scores = made @ made[q]
        true = [i for i in np.lexsort((np.arange(2500), -scores.round(9))) if i != q][:20]
        assert len(near) == 20 and np.allclose([s for _, s in near], scores[[i for i, _ in near]])
        hits += len({i for i, _ in near} & set(true))
    assert hits >= 0.95 * 20 * len(found)
    few = nearest_vectors(neighbour_index(table.where("vec_id < 3")), table.where("vec_id = 0")).collect()
    assert {r["vec_id"] for r in few} == {1, 2} and neighbour_index(table.where("false")) is None


def test_a_block_gives_only_what_is_nearer_than_the_neighbours_known():
    vectors = [[3.0, 0.0], [2.0, 0.0], [1.0, 0.0], [1.0, 0.0], [1.0, 0.0]]
    columns = {"block": [7] * 5, "visits": [False] * 3 + [True] * 2, "vec_id": [1, 2, 3, 8, 9], "vector": vectors, "farthest": [0.0] * 3 + [-2.5, 9.0]}
    found = pa.Table.from_batches(neighbour_graph._compare(iter([pa.RecordBatch.from_pydict(columns)]), 2, None)).to_pylist()
    assert [(r["vec_id"], sorted(n["vec_id"] for n in r["near"])) for r in found] == [(8, [1]), (9, [1, 2])]


def test_neighbours_are_found_whatever_the_lengths(spark, monkeypatch):
    monkeypatch.setattr(neighbour_graph, "BLOCK_ROWS", 200)
    centres = np.eye(8)
    centres[7] = 100 * (centres[0] + centres[7])  # far longer than the others, and the best for the first group
    made = np.repeat(centres, 200, axis=0) + np.random.default_rng(1).normal(size=(1600, 8)) / 100
    table = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(made)], "vec_id long, embedding array<double>")
    found = nearest_vectors(neighbour_index(table), table.where("vec_id in (0, 50, 100)")).collect()
    for query in (0, 50, 100):
        best = np.sort(made @ made[query])[::-1][:20]
        assert np.allclose([r["score"] for r in sorted(found, key=lambda r: r["rank"]) if r["query_id"] == query], best, atol=1e-9)


def test_byte_tokens_equal_the_library_on_mixed_characters():
    vocabulary = tokenizer_bytes(None, "byte_bpe_50k.json")
    ours, library = ByteTokens(vocabulary), Tokenizer.from_str(vocabulary.decode())
    rng, characters = np.random.default_rng(5), [*" \n\t\r\u3000aBé日9'sdmtlvre.!?", "<|endoftext|>"]
    for size in rng.integers(1, 14, 2000):
        text = "".join(rng.choice(characters, size))
        assert ours.encode(text).tolist() == library.encode(text, add_special_tokens=False).ids


@pytest.mark.parametrize("text", ["a" + " " * 1_000_000 + "b", "\n" * 1_000_000, "x\n" + "\n" * 20_000 + "y <|endoftext|>", " " * 15_000 + "\u3000\t" * 9000 + "\x1cw"])
def test_long_runs_of_blanks_are_encoded_as_the_library_does(text):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    with open(path, "rb") as f:
        found = ByteTokens(f.read()).encode(text)
    assert found.tolist() == Tokenizer.from_file(path).encode(text, add_special_tokens=False).ids


def test_large_alphabets_need_little_memory_and_change_no_phrase(monkeypatch):
    rng = random.Random(3)
    large = "".join(chr(0x4E00 + rng.randrange(3000)) for _ in range(40_000)) + "\U00020000\U00020001"
    references = (("a", "one two three " * 50), ("b", large))
    tracemalloc.start()
    language._model(references)
    held = tracemalloc.get_traced_memory()[0]
    tracemalloc.stop()
    assert held < 50_000_000
    texts = [large[50:700], "two three one", "\U00020000\U00020001" * 9, "\U00020001"]
    hashed = language._rates(texts, references)
    monkeypatch.setattr(language, "TABLE", 1 << 40)
    monkeypatch.setattr(language, "kept", lambda key, make: make())
    few = (references[0], ("b", large[:500]))
    dense = language._rates(texts, few)
    monkeypatch.setattr(language, "TABLE", 0)
    assert (language._rates(texts, few) == dense).all() and hashed[0].argmin() == hashed[2].argmin() == 1


def test_a_worker_drops_what_its_tasks_no_longer_use(monkeypatch):
    task = {"id": 1}
    monkeypatch.setattr(worker_memory.TaskContext, "get", lambda: SimpleNamespace(taskAttemptId=lambda: task["id"]))
    made = []
    for task["id"], key in [(1, "a"), (1, "b"), (2, "a"), (2, "b"), (3, "b"), (4, "a"), (4, "b")]:
        assert worker_memory.kept(key, lambda key=key: made.append(key) or key) == key
    assert made == ["a", "b", "a"]
    words = worker_memory.Remembered(1000)
    for i in range(9):
        words.make_room()
        words.add(str(i), b"")
    assert 0 < len(words) < 9 and "8" in words


def test_a_worker_finds_rare_words_once():
    found = []
    memory = WordMemory(lambda words: ((found.append(w) or w, 1) for w in words))
    rare = [f"w{i}" for i in range(300_000)]
    for _ in range(2):
        memory.learn([rare])
    assert len(found) == len(rare)


@pytest.mark.parametrize("own", [5, 20, 60])
def test_footers_go_however_much_of_a_page_they_fill(spark, own):
    rng = random.Random(own)

    def words(n):
        return " ".join("".join(rng.choice("abcdefghij") for _ in range(6)) for _ in range(n))

    pages = [(f"s{i % 20}", f"{words(own)}\n{footer}") for footer in [words(40) for _ in range(10)] for i in range(60)]
    article = [words(25) for _ in range(8)]
    for i in range(60):  # copies of one article, each with three words changed
        lines = [x.split() for x in article]
        for _ in range(3):
            rng.choice(lines)[rng.randrange(25)] = words(1)
        pages.append((f"s{i % 20}", "\n".join(map(" ".join, lines))))
    docs = spark.createDataFrame([(i, *p, "mine") for i, p in enumerate(pages)], "doc_id long, source string, text string, removed_lines string")
    assert without_repeated_lines(spark, docs.withColumn("n_chars", F.lit(1)), "").where("removed_lines = 'mine'").count() == len(pages)
    removed = {r["doc_id"]: r["removed_lines"] for r in without_boilerplate(docs).collect()}
    assert [removed[i] for i in range(len(pages))] == [1] * 600 + [0] * 60
