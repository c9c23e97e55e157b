"""Group near-duplicate documents: consistent weighted sampling over TF-IDF shingles, banded and verified.

1. Words are counted over all documents. A shingle weighs the mean inverse
   document frequency of its words, and one that the document repeats weighs more
   by the logarithm of its count.
2. Improved consistent weighted sampling draws shingles so that two documents
   draw the same one with the probability of their weighted Jaccard similarity.
   Documents with the same words are one from here on.
3. Bands of draws bring similar documents together. Within a band each document
   is first linked with a few others that share most draws, which joins large
   groups at little cost.
4. Then all documents of a band that are not in the same group yet are compared,
   in blocks, so that one that resembles a single other is found in any crowd.
5. Links are verified on the whole texts by weighted Jaccard similarity, and what
   is connected is a group.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from motormart.llm import hashing
from motormart.llm.components import connected_components
from motormart.llm.shingles import plain_texts, shingles
from motormart.sources.workspace import new_folder

#: Words are counted in this many buckets, so that the counts have the same size for any corpus.
BUCKETS = 1 << 18
BANDS, ROWS = 10, 3
#: How much more the rarest word weighs than one of every document.
RARITY = 0.25
#: Draws for a feature come from a table with this many rows, by the feature's hash.
TABLE = 1 << 14
#: Texts that are alike enough share this part of their draws with near certainty.
LEAST_SHARED = 0.45
#: All texts of a band are compared in blocks of this many.
BLOCK = 256
#: Texts that hold more together than twice these bytes are never compared in one task.
MOST_BYTES = 2 << 20
BLOCKS = pa.schema(
    [("docs", pa.list_(pa.int64())), ("band", pa.int64()), ("place", pa.int32()), ("block", pa.int64()), ("lowest", pa.int64()), ("highest", pa.int64()), ("data", pa.binary())]
)


def document_frequencies(content: DataFrame) -> np.ndarray:
    """In how many documents each bucket's words occur."""

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(BUCKETS, dtype=np.int64)
        for batch in hashing.small_batches(batches, "content"):
            words, bounds = hashing.words(batch.column("content").to_pylist())
            text = np.repeat(np.arange(batch.num_rows, dtype=np.uint64), np.diff(bounds))
            total += np.bincount((np.unique(text * BUCKETS + words % BUCKETS) % BUCKETS).astype(np.int64), minlength=BUCKETS)
        found = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(found), pa.array(total[found])], names=["bucket", "n"])

    counts = content.select("content").mapInArrow(count, "bucket long, n long").groupBy("bucket").agg(F.sum("n").alias("n")).toPandas()
    out = np.zeros(BUCKETS, dtype=np.int64)
    out[counts["bucket"]] = counts["n"]
    return out


def word_weights(frequencies: np.ndarray, documents: int) -> np.ndarray:
    """Inverse document frequency of each bucket, scaled from 1 for a word of every document to 1 + RARITY.

    The narrow range keeps one changed word from outweighing many that a large
    group of copies shares.
    """
    frequency = np.log((1 + documents) / (1 + np.minimum(frequencies, documents))) / np.log(1 + documents + 1)
    return (1 + RARITY * frequency).astype(np.float32)


def weigh(texts: list[bytes], weights: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct shingles of each text with their weights, and where each text's begin."""
    words, bounds, features, starts = shingles(texts)
    counts = np.diff(starts)
    text = np.repeat(np.arange(len(texts)), counts)
    n_words = np.diff(bounds)
    sums = np.concatenate(([0.0], np.cumsum(weights[(words % BUCKETS).astype(np.int64)], dtype=np.float64)))
    begin = np.arange(len(features)) - np.repeat(starts[:-1] - bounds[:-1], counts)
    size = np.minimum(5, np.repeat(n_words, counts))
    mean = (sums[begin + size] - sums[begin]) / np.maximum(size, 1)
    order = np.lexsort((features, text))
    features, text, mean = features[order], text[order], mean[order]
    new = np.flatnonzero(np.concatenate((np.ones(min(1, len(text)), bool), (features[1:] != features[:-1]) | (text[1:] != text[:-1]))))
    times = np.diff(np.concatenate((new, [len(text)])))
    return features[new], mean[new] * (1 + np.log(times)), np.searchsorted(text[new], np.arange(len(texts) + 1))


@lru_cache(maxsize=1)
def draw_tables() -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """For each row of the table and each draw: 1 / r, beta and ln c + r * beta - r, with r and c from Gamma(2, 1)."""
    random = np.random.default_rng(7)
    shape = (TABLE, BANDS * ROWS)
    r, c, beta = random.gamma(2, 1, shape), random.gamma(2, 1, shape), random.uniform(0, 1, shape)
    return tuple(x.astype(np.float32) for x in (r, beta, np.log(c) + r * beta - r))


def draw(features: np.ndarray, weights: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """The draws of each text as 32-bit hashes; zeros for a text without shingles."""
    r, beta, offset = draw_tables()
    out = np.zeros((len(starts) - 1, r.shape[1]), dtype=np.uint32)
    log = np.log(weights).astype(np.float32)[:, None]
    rows = (features >> np.uint64(40)).astype(np.int64) % TABLE
    for text, (a, b) in enumerate(zip(starts[:-1], starts[1:], strict=True)):
        least = np.full(r.shape[1], np.inf, dtype=np.float32)
        for at in range(a, b, 4096):
            part = slice(at, min(at + 4096, b))
            own = r[rows[part]]
            step = np.floor(log[part] / own + beta[rows[part]])
            value = offset[rows[part]] - own * step
            best = value.argmin(axis=0)
            lowest = value[best, np.arange(r.shape[1])]
            drawn = hashing.mix(features[part][best] ^ hashing.mix(step[best, np.arange(r.shape[1])].astype(np.int64).view(np.uint64)))
            out[text] = np.where(lowest < least, (drawn >> np.uint64(32)).astype(np.uint32), out[text])
            least = np.minimum(least, lowest)
    return out


def signatures(content: DataFrame, weights: np.ndarray) -> DataFrame:
    """Each text's draws, its size in bytes and a 128-bit hash of its words; texts without words are left out."""

    def rows(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in hashing.small_batches(batches, "content"):
            texts = batch.column("content").to_pylist()
            words, bounds = hashing.words(texts)
            one, two = (hashing.stretch(hashing.running(w), bounds[:-1], bounds[1:]).view(np.int64) for w in (words, hashing.mix(words)))
            drawn = draw(*weigh(texts, weights))
            keep = np.flatnonzero(np.diff(bounds))
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("doc_id").take(pa.array(keep)), pa.array(one[keep]), pa.array(two[keep]),
                    pa.array([drawn[i].tobytes() for i in keep], pa.binary()), pa.array([len(texts[i]) for i in keep], pa.int64()),
                ],
                names=["doc_id", "one", "two", "drawn", "size"],
            )

    return content.mapInArrow(rows, "doc_id long, one long, two long, drawn binary, size long")


def link_group(drawn: np.ndarray, turn: int, most: int = 256) -> tuple[np.ndarray, np.ndarray]:
    """Pairs of texts in one band to verify first, a few for each text.

    The texts that agree most with the commonest draws are likely originals: each
    text is paired with the best of 8 of them. Then texts are sorted by their draws
    from number ``turn`` on, so that those that share these too stand together, and
    in parts of ``most`` each is paired with the two that agree most with it.
    """
    n = len(drawn)
    common = np.zeros(drawn.shape[1], dtype=drawn.dtype)
    for i in range(drawn.shape[1]):
        values, counts = np.unique(drawn[:, i], return_counts=True)
        common[i] = values[counts.argmax()]
    heads = np.argsort(-(drawn == common).sum(axis=1), kind="stable")[:8]
    agree = (drawn[:, None, :] == drawn[None, heads, :]).sum(axis=2)
    agree[heads, np.arange(len(heads))] = -1
    a, b = [np.arange(n), heads[1:]], [heads[agree.argmax(axis=1)], heads[:-1]]
    order = np.lexsort(np.roll(drawn, -turn, axis=1).T[::-1])
    for at in range(0, n, most):
        part = order[at : at + most]
        agree = (drawn[part][:, None, :] == drawn[part][None, :, :]).sum(axis=2, dtype=np.int16)
        np.fill_diagonal(agree, -1)
        for _ in range(min(2, len(part) - 1)):
            best = agree.argmax(axis=1)
            a.append(part)
            b.append(part[best])
            agree[np.arange(len(part)), best] = -1
    a, b = np.concatenate(a), np.concatenate(b)
    return tuple(x[(a != b) & ((drawn[a] == drawn[b]).mean(axis=1) >= LEAST_SHARED)] for x in (a, b))


def _link_bands(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Pairs within each band of a sorted batch; for bands that a batch may have cut, their likely originals too."""
    for batch in batches:
        if not batch.num_rows:
            continue
        band, doc = batch.column("band").to_numpy(), batch.column("doc_id").to_numpy()
        drawn = np.frombuffer(b"".join(batch.column("drawn").to_pylist()), dtype=np.uint32).reshape(batch.num_rows, -1)
        cuts = [0, *(np.flatnonzero(band[1:] != band[:-1]) + 1), len(band)]
        a, b, heads = [], [], []
        for begin, end in zip(cuts, cuts[1:], strict=False):
            if end - begin > 1:
                one, two = link_group(drawn[begin:end], int(band[begin]) % drawn.shape[1])
                a.append(doc[begin + one])
                b.append(doc[begin + two])
            if begin == 0 or end == len(band):
                common = (drawn[begin:end] == drawn[begin + (end - begin) // 2]).sum(axis=1)
                heads.append(begin + np.argsort(-common, kind="stable")[:16])
        pairs = np.unique(np.column_stack((np.concatenate([np.zeros(0, np.int64), *a]), np.concatenate([np.zeros(0, np.int64), *b]))), axis=0)
        kept = np.concatenate(heads)
        yield pa.RecordBatch.from_arrays(
            [
                pa.array(np.concatenate((pairs[:, 0], doc[kept]))),
                pa.array(np.concatenate((pairs[:, 1], np.zeros(len(kept), np.int64))), mask=np.arange(len(pairs) + len(kept)) >= len(pairs)),
                pa.array([*[0] * len(pairs), *band[kept].tolist()], pa.int64()),
                pa.array([*[None] * len(pairs), *(drawn[i].tobytes() for i in kept)], pa.binary()),
            ],
            names=["a", "b", "band", "drawn"],
        )


def band_keys() -> Column:
    """A hash of each band of a text's draws."""
    return F.array(*[F.xxhash64(F.lit(i), F.substring("drawn", 4 * ROWS * i + 1, 4 * ROWS)) for i in range(BANDS)])


def candidate_links(texts: DataFrame) -> DataFrame:
    """Pairs a < b of texts that share a band of draws, a few for each text.

    Bands are sorted over all tasks, so that a band that many texts share is dealt
    over several. Where the order was cut, some texts of each part meet again.
    """
    spark = texts.sparkSession
    schema = "a long, b long, band long, drawn binary"
    rows = texts.select(F.posexplode(band_keys()).alias("place", "band"), "doc_id", "drawn").drop("place")
    folder = new_folder(spark, "bands")
    rows.repartitionByRange("band", "doc_id").sortWithinPartitions("band", "doc_id").mapInArrow(_link_bands, schema).write.parquet(folder)
    first = spark.read.parquet(folder)
    cut = first.where("b is null").select("band", F.col("a").alias("doc_id"), "drawn")
    again = cut.repartition("band").sortWithinPartitions("band", "doc_id").mapInArrow(_link_bands, schema)
    pairs = first.unionByName(again).where("b is not null")
    return pairs.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct()


def verified_links(content: DataFrame, pairs: DataFrame, weights: np.ndarray, least: float) -> DataFrame:
    """The pairs whose texts have a weighted Jaccard similarity of ``least`` or more."""

    def rows(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in hashing.small_batches(batches, "one"):
            n = batch.num_rows
            features, weight, starts = weigh(batch.column("one").to_pylist() + batch.column("two").to_pylist(), weights)
            alike = np.zeros(n)
            for i in range(n):
                one, two = slice(starts[i], starts[i + 1]), slice(starts[n + i], starts[n + i + 1])
                _, x, y = np.intersect1d(features[one], features[two], assume_unique=True, return_indices=True)
                shared = np.minimum(weight[one][x], weight[two][y]).sum()
                alike[i] = shared / (weight[one].sum() + weight[two].sum() - shared)
            yield batch.select(["a", "b"]).filter(pa.array(alike >= least))

    one = content.select(F.col("doc_id").alias("a"), F.col("content").alias("one"))
    two = content.select(F.col("doc_id").alias("b"), F.col("content").alias("two"))
    return pairs.join(one, "a").join(two, "b").select("a", "b", "one", "two").mapInArrow(rows, "a long, b long")


def open_texts(place: int, one: tuple[np.ndarray, ...], two: tuple[np.ndarray, ...]) -> list[int]:
    """The doc_ids of two blocks of one band that have a likely partner in the other block, but in another group.

    A block is its texts' doc_ids, groups and draws. Pairs that also share a band
    before number ``place`` are left to that one.
    """
    (doc_one, group_one, drawn_one), (doc_two, group_two, drawn_two) = one, two
    same = drawn_one[:, None, :] == drawn_two[None, :, :]
    likely = (group_one[:, None] != group_two[None, :]) & (same.sum(axis=2, dtype=np.int16) >= LEAST_SHARED * same.shape[2])
    for band in range(place):
        likely &= ~same[:, :, band * ROWS : (band + 1) * ROWS].all(axis=2)
    return np.union1d(doc_one[likely.any(axis=1)], doc_two[likely.any(axis=0)]).tolist()


def _compare_bands(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Texts to compare within each block of a sorted batch; blocks that may have others of their band come along."""
    for batch in batches:
        if not batch.num_rows:
            continue
        band, place, doc, group = (batch.column(c).to_numpy() for c in ("band", "place", "doc_id", "group"))
        drawn = np.frombuffer(b"".join(batch.column("drawn").to_pylist()), dtype=np.uint32).reshape(batch.num_rows, -1)
        cuts = [0, *(np.flatnonzero(band[1:] != band[:-1]) + 1), len(band)]
        out = []
        for begin, end in zip(cuts, cuts[1:], strict=False):
            for at in range(begin, end, BLOCK):
                part = slice(at, min(at + BLOCK, end))
                block = doc[part], group[part], drawn[part]
                lowest, highest = int(group[part].min()), int(group[part].max())
                found = open_texts(int(place[at]), block, block) if lowest < highest else []
                if found:
                    out.append({"docs": found})
                if begin == 0 or end == len(band) or end - begin > BLOCK:
                    data = b"".join(x.tobytes() for x in block)
                    out.append({"band": int(band[at]), "place": int(place[at]), "block": int(doc[at]), "lowest": lowest, "highest": highest, "data": data})
        yield pa.RecordBatch.from_pylist(out, schema=BLOCKS)


def _compare_blocks(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Texts to compare between two blocks of the same band."""
    width = 16 + 4 * BANDS * ROWS

    def block(data: bytes) -> tuple[np.ndarray, ...]:
        n = len(data) // width
        ids = np.frombuffer(data, dtype=np.int64, count=2 * n)
        return ids[:n], ids[n:], np.frombuffer(data, dtype=np.uint32, offset=16 * n).reshape(n, -1)

    for batch in batches:
        found = [open_texts(r["place"], block(r["one"]), block(r["two"])) for r in batch.to_pylist()]
        yield pa.RecordBatch.from_arrays([pa.array([f for f in found if f], pa.list_(pa.int64()))], names=["docs"])


def texts_to_compare(texts: DataFrame) -> DataFrame:
    """Sets of doc_ids that hold every likely pair of texts that share a band, but not a group yet.

    ``texts`` has doc_id, group and drawn. Each band is cut into blocks of texts, and
    each block meets itself and all others of its band, except where both hold
    one and the same group.
    """
    spark = texts.sparkSession
    rows = texts.select(F.posexplode(band_keys()).alias("place", "band"), "doc_id", "group", "drawn")
    folder = new_folder(spark, "blocks")
    schema = "docs array<long>, band long, place int, block long, lowest long, highest long, data binary"
    order = ("band", "group", "doc_id")
    rows.repartitionByRange(*order).sortWithinPartitions(*order).mapInArrow(_compare_bands, schema).write.parquet(folder)
    found = spark.read.parquet(folder)
    blocks = found.where("data is not null")
    one, two = (blocks.select("band", *[F.col(c).alias(f"{c}_{side}") for c in ("block", "lowest", "highest")]) for side in ("one", "two"))
    meet = one.join(two, "band").where("block_one < block_two and least(lowest_one, lowest_two) < greatest(highest_one, highest_two)")
    pairs = (
        meet.select("band", "block_one", "block_two")
        .join(blocks.select("band", "place", F.col("block").alias("block_one"), F.col("data").alias("one")), ["band", "block_one"])
        .join(blocks.select("band", F.col("block").alias("block_two"), F.col("data").alias("two")), ["band", "block_two"])
    )
    between = pairs.select("place", "one", "two").mapInArrow(_compare_blocks, "docs array<long>")
    return found.where("docs is not null").select("docs").unionByName(between).distinct()


def similarities(features: np.ndarray, weights: np.ndarray, starts: np.ndarray) -> Iterator[np.ndarray]:
    """For each text its weighted Jaccard similarity with all texts; each must have a shingle."""
    distinct, place = np.unique(features, return_inverse=True)
    total = np.add.reduceat(weights, starts[:-1])
    own = np.zeros(len(distinct), dtype=weights.dtype)
    for i, (a, b) in enumerate(zip(starts[:-1], starts[1:], strict=True)):
        own[place[a:b]] = weights[a:b]
        shared = np.add.reduceat(np.minimum(weights, own[place]), starts[:-1])
        own[place[a:b]] = 0
        yield shared / (total + total[i] - shared)


def links_between_groups(content: DataFrame, texts: DataFrame, sets: DataFrame, weights: np.ndarray, least: float) -> DataFrame:
    """Pairs a, b of groups that are connected by texts of one set with a similarity of ``least`` or more.

    A set with long texts is cut into parts of about ``MOST_BYTES``, and each two parts meet in a task.
    """

    def compare(rows: pa.Table) -> pa.Table:
        parts = [weigh(batch.column("content").to_pylist(), weights) for batch in hashing.small_batches(rows.to_batches(), "content")]
        features, weight = (np.concatenate([p[i] for p in parts]) for i in (0, 1))
        sizes = np.concatenate([np.diff(p[2]) for p in parts])
        group = rows.column("group").to_numpy()[sizes > 0]
        joined, links = group.copy(), []
        for i, alike in enumerate(similarities(features, weight, np.cumsum([0, *sizes[sizes > 0]]))):
            for j in np.flatnonzero((alike >= least) & (joined != joined[i])):
                if joined[j] != joined[i]:
                    links.append((group[i], group[j]))
                    joined[joined == joined[j]] = joined[i]
        a, b = np.array(links, dtype=np.int64).reshape(-1, 2).T
        return pa.table({"a": a, "b": b})

    members = sets.select(F.xxhash64("docs").alias("set"), F.explode("docs").alias("doc_id")).join(texts.select("doc_id", "group", "size").distinct(), "doc_id")
    of_set = Window.partitionBy("set")
    part = F.floor(F.sum(F.least("size", F.lit(MOST_BYTES))).over(of_set.orderBy("doc_id")) / MOST_BYTES)
    parted = members.withColumn("part", part).withColumn("last", F.max("part").over(of_set))
    meet = parted.withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), "last"))).where("last = 0 or other <> part")
    return (
        meet.select("set", F.least("part", "other").alias("low"), F.greatest("part", "other").alias("high"), "doc_id", "group")
        .join(content, "doc_id")
        .select("set", "low", "high", "group", "content")
        .groupBy("set", "low", "high")
        .applyInArrow(compare, "a long, b long")
    )


def near_duplicate_groups(documents: DataFrame, least_similarity: float = 0.8) -> DataFrame:
    """Each document with the group of documents that it nearly equals, directly or through others.

    ``documents`` has doc_id and text. Texts are compared by shingles of five
    words, without regard to case and white space. Returns doc_id and group_id (the
    smallest doc_id of the group). A null text or one without words is a group of
    its own. Rows without doc_id are left out, and rows that share a doc_id are in
    the same group. Other columns are ignored.
    """
    spark = documents.sparkSession
    content = plain_texts(documents)
    weights = word_weights(document_frequencies(content), content.count())
    folder = new_folder(spark, "signatures")
    signatures(content, weights).write.parquet(folder)
    signed = spark.read.parquet(folder)
    texts = signed.groupBy("one", "two").agg(F.min(F.struct("doc_id", "drawn", "size")).alias("first")).select("one", "two", "first.*")
    links_at = new_folder(spark, "links")
    verified_links(content, candidate_links(texts), weights, least_similarity).write.parquet(links_at)
    first = connected_components(spark.read.parquet(links_at))
    grouped_at = new_folder(spark, "grouped")
    texts.join(first, F.col("doc_id") == F.col("id"), "left").select(
        "one", "two", "doc_id", "drawn", "size", F.coalesce("component", "doc_id").alias("group")
    ).write.parquet(grouped_at)
    grouped = spark.read.parquet(grouped_at)
    between_at = new_folder(spark, "links")
    links_between_groups(content, grouped, texts_to_compare(grouped), weights, least_similarity).write.parquet(between_at)
    last = connected_components(spark.read.parquet(between_at))
    by_text = grouped.join(last, F.col("group") == F.col("id"), "left").select("one", "two", F.coalesce("component", "group").alias("group_id"))
    members = signed.join(by_text, ["one", "two"]).groupBy("doc_id").agg(F.min("group_id").alias("group_id"))
    return (
        documents.where("doc_id is not null")
        .select(F.col("doc_id").cast("long"))
        .distinct()
        .join(members, "doc_id", "left")
        .select("doc_id", F.coalesce("group_id", "doc_id").alias("group_id"))
    )
