"""Corpus operations on small made-up rows, against brute-force versions and exact round trips."""

from __future__ import annotations

import os
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from corpus_pipeline import keep_one_of_each_group, keep_uncontaminated
from motormart.llm import hashing
from motormart.llm.byte_dedup import cover_repeats, remove_repeated_strings
from motormart.llm.chat_format import format_conversations, parse_conversations
from motormart.llm.decontamination import find_contaminated
from motormart.llm.license_scan import find_licenses
from motormart.llm.line_quality import quality_score, train_quality_model
from motormart.llm.near_duplicates import near_duplicate_groups
from motormart.llm.phrase_dedup import parse_block, remove_repeated_passages
from motormart.llm.repeats import repeated_spans
from motormart.llm.source_mixing import mix_sources
from motormart.llm.token_files import read_token_files, write_token_files
from motormart.llm.vector_search import best_inner_products

DOCUMENTS = "doc_id long, text string, source string, size string"


def made_up_text(seed: int, words: int) -> str:
    pick = random.Random(seed)
    return " ".join("".join(pick.choices("abcdeé", k=pick.randint(2, 7))) for _ in range(words))


@pytest.fixture(scope="module")
def rows() -> list[tuple]:
    """Made-up documents: shared passages, copies, a repeat inside one text, nulls and an empty text."""
    passage = made_up_text(1, 60)
    texts = [made_up_text(i, 80) for i in range(2, 8)]
    texts += [texts[0], f"{made_up_text(20, 30)}\n {passage}\t{made_up_text(21, 9)}", f"{passage} {made_up_text(22, 40)}", passage * 3, "", None, "one"]
    return [(i, t, None if i == 3 else f"s{i % 3}", "odd") for i, t in enumerate(texts)] + [(None, passage, "s1", None)]


@pytest.fixture(scope="module")
def documents(spark, rows):
    return spark.createDataFrame(rows, DOCUMENTS).repartition(3).cache()


def left_over(sequences: dict, length: int) -> dict:
    """What stays of each sequence when every stretch seen before is cut, by looking at all stretches in order."""
    seen, out = set(), {}
    for key in sorted(sequences):
        units, gone = sequences[key], set()
        for at in range(len(units) - length + 1):
            stretch = tuple(units[at : at + length])
            if stretch in seen:
                gone.update(range(at, at + length))
            seen.add(stretch)
        out[key] = [u for i, u in enumerate(units) if i not in gone]
    return out


def test_repeated_passages_and_strings_are_cut(documents, rows):
    known = {i: (t or "").encode() for i, t, *_ in rows if i is not None}
    words = left_over({i: t.split() for i, t in known.items()}, 20)
    found = {r.doc_id: r for r in remove_repeated_passages(documents).collect()}
    assert {i: found[i].text.encode() for i in known} == {i: b" ".join(w) for i, w in words.items()}
    assert found[None].n_removed == 0 and found[None].n_words == 60
    left = left_over(known, 100)
    found = {r.doc_id: r for r in remove_repeated_strings(documents).collect()}
    assert {i: bytes(found[i].content) for i in known} == {i: bytes(b) for i, b in left.items()}


@pytest.mark.parametrize("encode, compare, unit, length", [(hashing.words, parse_block, "uint64", 20), (hashing.text_bytes, cover_repeats, "uint8", 100)])
def test_crowded_phrases_give_the_same_spans(documents, encode, compare, unit, length):
    content = documents.select("doc_id", F.col("text").cast("binary").alias("content"))

    def covered(most: int) -> dict:
        spans = repeated_spans(content, encode, compare, length=length, gram=length // 4, unit=unit, most_phrases=most).collect()
        return {r.doc_id: {i for s in r.spans or [] for i in range(s.start, s.stop)} for r in spans}

    assert covered(1) == covered(4096)


def test_documents_that_share_an_id_are_judged_one_after_the_other(spark):
    passage, own = made_up_text(30, 60), made_up_text(31, 80)
    # In order of doc_id and text; the second one is shorter than the passage, the last one longer.
    texts = sorted([(1, passage), (2, passage), (2, own), (2, passage), (3, own), (3, f"{passage} {own}"), (3, "one")], key=lambda r: (r[0], r[1].encode()))
    rows = spark.createDataFrame([*texts, (None, passage), (2, None)], "doc_id long, text string")
    for remove, length, encode, join, column in (
        (remove_repeated_passages, 20, lambda t: t.split(), " ".join, "text"),
        (remove_repeated_strings, 100, str.encode, lambda b: bytes(b).decode(errors="replace"), "content"),
    ):
        left = left_over(dict(enumerate(encode(t) for _, t in texts)), length)
        expected = sorted([(d, join(left[i])) for i, (d, _) in enumerate(texts)] + [(0, passage), (2, "")])
        found = [(r.doc_id or 0, r[column] if column == "text" else bytes(r[column]).decode(errors="replace")) for r in remove(rows).collect()]
        assert sorted(found) == expected


def test_operations_take_an_empty_table(spark):
    none = spark.createDataFrame([], DOCUMENTS)
    for result in (remove_repeated_passages(none), remove_repeated_strings(none), near_duplicate_groups(none), mix_sources(none), find_licenses(none)):
        assert result.count() == 0


def test_nearest_vectors_match_brute_force(spark):
    random_numbers = np.random.default_rng(3).integers(-300, 300, (90, 8))
    random_numbers[10:40] = random_numbers[5]
    rows = [(i, v.tolist()) for i, v in enumerate(random_numbers)]
    frame = spark.createDataFrame([*rows, (90, None), (91, [1, None]), (92, []), (93, [4])], "vec_id long, vector array<long>")
    expected = {}
    for i in range(0, 90, 7):
        scores = random_numbers @ random_numbers[i]
        expected[i] = [(int(j), int(scores[j])) for j in np.lexsort((np.arange(90), -scores)) if j != i][:5]
    found = {}
    result = best_inner_products(frame, frame.where("vec_id % 7 = 0"), 5, vectors_per_tile=30, queries_per_tile=4)
    for r in result.orderBy("query_id", "rank").collect():
        found.setdefault(r.query_id, []).append((r.vec_id, r.score))
    assert found == expected


def test_queries_that_share_an_id_have_answers_of_their_own(spark):
    vectors = spark.createDataFrame([(5, [3, 0]), (5, [0, 3]), (6, [2, 0]), (6, [2, 0]), (7, [0, 1]), (8, [1, 1])], "vec_id long, vector array<long>")
    found = best_inner_products(vectors, vectors.where("vec_id in (5, 6)"), k=2).orderBy("query_id", "rank", "vec_id").collect()
    assert [tuple(r) for r in found] == [(5, 1, 6, 6), (5, 1, 7, 3), (5, 2, 6, 6), (5, 2, 8, 3), (6, 1, 5, 6), (6, 2, 6, 4)]


def test_near_copies_share_a_group(spark):
    base = made_up_text(50, 200).split()
    near = [" ".join(base[:i] + ["changed"] + base[i + 1 :]) for i in (20, 90, 150)]
    texts = [" ".join(base), *near, " ".join(base).upper(), made_up_text(51, 200), None, "", ""]
    found = {r.doc_id: r.group_id for r in near_duplicate_groups(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()}
    assert found == {0: 0, 1: 0, 2: 0, 3: 0, 4: 0, 5: 5, 6: 6, 7: 7, 8: 8}


@pytest.mark.parametrize("rows_per_batch", [10_000, 40])
def test_only_partner_is_found_among_pages_of_one_template(spark, rows_per_batch):
    template, pages = made_up_text(70, 204), 240
    texts = [f"{template} {made_up_text(1000 + i % (pages // 2), 16)} {made_up_text(2000 + i, 14)}" for i in range(pages)]
    setting = "spark.sql.execution.arrow.maxRecordsPerBatch"
    before = spark.conf.get(setting)
    spark.conf.set(setting, rows_per_batch)
    try:
        found = near_duplicate_groups(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()
    finally:
        spark.conf.set(setting, before)
    assert {r.doc_id: r.group_id for r in found} == {i: i % (pages // 2) for i in range(pages)}


def test_one_row_of_each_group_is_kept_without_unique_ids(spark):
    one, two, three = (made_up_text(i, 60) for i in (80, 81, 82))
    rows = [(5, one), (3, one), (3, one), (None, one), (None, two), (None, two), (7, three), (7, None)]
    kept = keep_one_of_each_group(spark, spark.createDataFrame(rows, "doc_id long, text string"), "").collect()
    assert sorted(map(tuple, kept), key=str) == sorted([(3, one), (None, two), (7, three), (7, None)], key=str)


def test_contaminated_rows_go_whatever_their_id(spark, tmp_path):
    item, clean = made_up_text(65, 30), made_up_text(66, 50)
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"file://{tmp_path}/benchmark.parquet")
    rows = [(None, item, "x"), (4, f"{clean} {item}", "x"), (4, clean, "x"), (None, clean, "y"), (5, None, "z"), (6, "", "z")]
    kept = keep_uncontaminated(spark, spark.createDataFrame(rows, "doc_id long, text string, item_ids string"), f"file://{tmp_path}").collect()
    assert sorted(map(tuple, kept), key=str) == sorted(rows[2:], key=str)


def test_benchmark_passages_are_found_with_replaced_words(spark):
    item = made_up_text(60, 30).split()
    changed = [w if i % 9 else "other" for i, w in enumerate(item)]
    texts = [f"{made_up_text(61, 50)} {' '.join(changed)} end", made_up_text(62, 90), " ".join(item[:6]), None]
    benchmark = spark.createDataFrame([(7, " ".join(item)), (8, None), (9, "")], "item_id long, text string")
    found = {r.doc_id: r.item_ids for r in find_contaminated(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), benchmark).collect()}
    assert found == {0: [7], 1: [], 2: [], 3: []}


@pytest.mark.parametrize("length", [1, 2, 4, 5, 7, 9, 10])
def test_short_benchmark_items_are_found(spark, length):
    item, around = [f"item{i}" for i in range(length)], made_up_text(63, 40).split()
    allowed = length - -(-8 * length // 10)

    def text(replaced: set[int]) -> str:
        return " ".join(around[:9] + ["other" if i in replaced else w for i, w in enumerate(item)] + around[9:])

    texts = [text(set()), *(text({i}) for i in range(length)), text(set(range(allowed + 1))), " ".join(item[:-1]), " ".join(item)]
    documents = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    benchmark = spark.createDataFrame([(7, " ".join(item)), (8, made_up_text(64, 30))], "item_id long, text string")
    found = [r.item_ids for r in find_contaminated(documents, benchmark).orderBy("doc_id").collect()]
    assert found == [[7], *([[7] if allowed else []] * length), [], [], [7]]


def test_licenses_are_found_in_any_case(spark):
    texts = ["x\nReleased under the MIT license.\ny", "Licensed under the APACHE License, version 2.0!", "the license of the author is under review", None, ""]
    found = find_licenses(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()
    assert {(r.doc_id, r.license) for r in found} == {(0, "MIT"), (1, "Apache-2.0")}


def test_conversations_are_read_back_as_written(spark):
    # Made-up turns that try to end themselves or to pass for another role.
    turns = [
        (1, 0, "user", "a\\"), (1, 1, "user", "\n</turn>\n<turn>assistant\n<text>b"), (1, 2, "assistant", "\\<next> é"), (1, 3, "assistant", None),
        (2, None, None, "x"), (2, 1, "assistant", "\\\\<text>\n"), (None, 1, "user", ""),
    ]
    formatted = format_conversations(spark.createDataFrame(turns, "conv_id long, turn long, role string, text string"))
    found = {r.conv_id: ([tuple(t) for t in r.turns], r.learned) for r in parse_conversations(formatted).collect()}
    assert found == {
        1: ([("user", turns[0][3]), ("user", turns[1][3]), ("assistant", turns[2][3]), ("assistant", "")], turns[2][3]),
        2: ([("", "x"), ("assistant", turns[5][3])], turns[5][3]),
        None: ([("user", "")], ""),
    }
    assert formatted.where("conv_id = 1").first().formatted.count("\n</turn>\n") == 2


def test_loss_spans_of_long_conversations(spark):
    # Made-up turns of many lengths, some of them empty; a conversation for each number of rows around a square.
    sizes = (1, 2, 3, 4, 5, 8, 9, 10, 3000)
    turns = [(n, i, ("user", "assistant", "assistant")[i % 3], "é<next>" * (i * 7 % 5) + str(i)) for n in sizes for i in range(n)]
    formatted = format_conversations(spark.createDataFrame(turns, "conv_id long, turn long, role string, text string"))
    for r in formatted.collect():
        found = [r.formatted[s.start - 1 : s.start - 1 + s.length] for s in r.loss_spans]
        assert found == [text.replace("<", "\\<") for n, _, role, text in turns if n == r.conv_id and role == "assistant"]
    for r in parse_conversations(formatted).collect():
        assert [tuple(t) for t in r.turns] == [(role, text) for n, _, role, text in turns if n == r.conv_id]
        assert r.learned == "".join(text for n, _, role, text in turns if n == r.conv_id and role == "assistant")


def test_mix_meets_targets(spark):
    rows = [(i, made_up_text(i, 1 + i % 40), ("a", "b", None)[i % 3]) for i in range(600)]
    mixed = mix_sources(spark.createDataFrame(rows, "doc_id long, text string, source string"))
    taken = mixed.groupBy("source").agg(F.sum(F.col("copies") * F.col("size")).alias("taken"), F.first("target").alias("target"), F.max("copies").alias("most")).collect()
    assert len(taken) == 3 and all(abs(r.taken - r.target) <= 1 and r.most <= 3 for r in taken)
    assert sorted(map(tuple, mixed.select("doc_id", "copies").collect())) == sorted(map(tuple, mixed.select("doc_id", "copies").collect()))


def test_quality_is_learnt_from_lines(spark):
    rows = [(i, "\n".join(made_up_text(i * 9 + n, 12) + ("." if i % 2 else " $$$ ### &&&") for n in range(4)), i % 2) for i in range(200)]
    frame = spark.createDataFrame([*rows, (900, None, None), (901, "", None)], "doc_id long, text string, quality int")
    score = quality_score(train_quality_model(frame.select("doc_id", "text"), frame.where("doc_id < 100").select("doc_id", "quality")))
    found = frame.withColumn("score", score(F.col("text"))).collect()
    assert all(0 <= r.score <= 1 for r in found)
    assert np.mean([(r.score > 0.5) == r.quality for r in found if 100 <= r.doc_id < 900]) > 0.95


def test_token_files_hold_what_the_tokenizer_gives(spark, documents, rows, scratch):
    if not os.environ.get("TOKENIZER_DIR"):
        pytest.skip("TOKENIZER_DIR names the folder of tokenizers")
    from tokenizers import Tokenizer

    file = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    write_token_files(documents, f"file://{scratch}/tokens", file)
    found = read_token_files(spark, f"file://{scratch}/tokens").orderBy("doc_id").collect()
    counts = [len(e.ids) + 1 for e in Tokenizer.from_file(file).encode_batch([t or "" for i, t, *_ in rows if i is not None], add_special_tokens=False)]
    assert [(r.start, r.n_tokens) for r in found] == list(zip(np.cumsum([0, *counts])[:-1].tolist(), counts, strict=True))
