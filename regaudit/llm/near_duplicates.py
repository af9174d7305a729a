"""Group near-duplicate documents with an LSH forest over MinHash signatures.

Documents are sets of word shingles. Their signatures are sorted in several
orders, each reading the signature's symbols in another sequence. Documents
with a long common prefix then stand side by side, so each one's neighbours
in every order are its candidates. The depth that makes two documents
neighbours follows from how crowded their part of an order is: there is no
fixed prefix length and no bucket that can overflow.

Thousands of edited copies may each be linked to their original but not to
each other, and then stand between it and the rest. So a document is also
compared with the centre of each neighbour: the most linked document that the
neighbour is linked to. Documents of one group are no neighbours. The first
searches read few orders: they join most of a large group, which then has no
pairs inside it that every order would find anew. After a search in all orders,
most documents have been compared with all that begin like them in any order.
Those that resemble others are searched once more, in fresh orders and with more
neighbours. From then on only those are that stand in a crowd of look-alikes which
reaches beyond the neighbours read. That ends when no such crowd is left, or when
two searches in a row find no new link.

Candidates are confirmed on their full shingle sets, in turns. In each, every
group (at the start a single document) is compared with one other group that
is probably linked to it. Groups merge, and candidates inside one group need no
comparison any more. When few such candidates are left, all remaining ones are
compared. So a large group of copies costs a few comparisons for each member.
How similar two sets probably are is read from a sketch of each, so texts are
only sent for pairs that may be linked. In a search that reads many neighbours,
the sketches are read where the documents stand side by side: thousands that are
alike, but not enough to be linked, would otherwise make millions of pairs.
"""

from __future__ import annotations

import functools
import itertools
import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from regaudit.llm import textarrays
from regaudit.operators.joins import bounded_count, restrict_to_keys
from regaudit.session import checkpoint_dir, store_table

SHINGLE_WORDS = 5
SYMBOLS = 64      # signature length; each symbol is one byte of a minimum hash
ORDERS = 20       # sorted orders of the signatures
FIRST_ORDERS = (1, 3)  # orders of the first searches
NEIGHBOURS = (2, 16, 128)  # rows of other groups compared on either side in each order, by search; the last number stays
BEGINNING = 3     # equal first symbols that make a crowd; of linked documents, all but one pair in 50,000 share them in some order
COMPARED = 1 << 17  # pairs of signatures looked at in one go, about
SLOTS = 512       # a set's sketch: the least hash of each slot, in four bits
FEW = 0.05        # likely candidates for each document below which turns end
SENT = 200_000    # most rows sent to every executor; they pass through the driver, whose memory does not grow with the documents
RUN = 1 << 19     # bytes of text hashed at once, unless one text is longer

_random = np.random.default_rng(5)
_FACTORS = _random.integers(1, 2**63, SYMBOLS, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def shingle_sets(texts: pa.Array, size: int = SHINGLE_WORDS) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """(first row, hashes, bounds) of runs of rows; row i holds hashes[bounds[i]:bounds[i + 1]], sorted, each once.

    Letters A-Z count as lower case. A text of fewer than ``size`` words is one shingle.
    """
    for first, data, starts in textarrays.slices(texts, RUN):
        data = textarrays.lower_ascii(data)
        begin, end, row = textarrays.words(data, starts)
        hashes = textarrays.word_hashes(data, begin, end)
        bounds = np.searchsorted(row, np.arange(len(starts)))
        at = np.arange(len(hashes))
        whole = np.minimum(at + size, bounds[row + 1])
        chosen = (whole - at == size) | (at == bounds[row])
        shingles = textarrays.range_hashes(hashes, at[chosen], whole[chosen])
        row = row[chosen]
        bounds = np.searchsorted(row, np.arange(len(starts)))
        for a, b in zip(bounds[:-1], bounds[1:]):
            shingles[a:b].sort()
        new = np.ones(len(shingles), bool)
        new[1:] = (shingles[1:] != shingles[:-1]) | (row[1:] != row[:-1])
        yield first, shingles[new], np.searchsorted(row[new], np.arange(len(starts)))


def _sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """doc_id, text -> doc_id, set size, two sums that identify the set, signature, sketch."""
    for batch in batches:
        for first, shingles, bounds in shingle_sets(batch["text"]):
            sizes = np.diff(bounds)
            full = np.flatnonzero(sizes)
            sums, symbols = np.zeros((2, len(sizes)), np.uint64), np.zeros((len(sizes), SYMBOLS), np.uint8)
            mixed = textarrays.mix(shingles)
            # Sets are sorted, so written from the end, each slot is left with its least hash; 0 is an empty slot.
            slot = np.repeat(np.arange(len(sizes)) * SLOTS, sizes) + (shingles % np.uint64(SLOTS)).astype(np.int64)
            sketches = np.zeros(len(sizes) * SLOTS, np.uint8)
            sketches[slot[::-1]] = (mixed % np.uint64(15) + np.uint64(1))[::-1]
            sketches = (sketches[::2] << 4 | sketches[1::2]).reshape(-1, SLOTS // 2)
            if len(full):
                at = bounds[full]
                sums[0][full] = np.add.reduceat(shingles, at)
                sums[1][full] = np.add.reduceat(mixed, at)
                for j, factor in enumerate(_FACTORS):
                    least = np.minimum.reduceat(shingles * factor, at)
                    symbols[full, j] = textarrays.mix(least) >> np.uint64(56)
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"].slice(first, len(sizes)), pa.array(sizes, pa.int64()), pa.array(sums[0].view(np.int64)),
                 pa.array(sums[1].view(np.int64)), pa.array([row.tobytes() for row in symbols], pa.binary()),
                 pa.array([row.tobytes() for row in sketches], pa.binary())],
                ["doc_id", "n_shingles", "sum_a", "sum_b", "signature", "sketch"])


def _reorder(search: int, orders: int, others: list[str]):
    """Each signature once for every order of this search, its symbols in that order's sequence, beside the ``others``."""
    random = np.random.default_rng([5, search])
    sequences = [random.permutation(SYMBOLS) for _ in range(orders)]

    def reorder(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            symbols = np.frombuffer(b"".join(batch["signature"].to_pylist()), np.uint8).reshape(-1, SYMBOLS)
            for order, sequence in enumerate(sequences):
                rows = np.ascontiguousarray(symbols[:, sequence])
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.full(len(rows), order, np.int32)), pa.array([row.tobytes() for row in rows], pa.binary()),
                     *(batch[c] for c in others)], ["forest_order", "symbols", *others])

    return reorder


def _next_of_others(groups: np.ndarray, reach: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """(row, later row) for the ``reach`` next rows of other groups after each row, one step at a time."""
    size = len(groups)
    last = np.append(np.flatnonzero(groups[1:] != groups[:-1]), size - 1)
    after_run = np.repeat(last + 1, np.diff(last, prepend=-1))
    row, at = np.arange(size), np.arange(size)
    for _ in range(reach):
        at = at + 1
        row, at = row[at < size], at[at < size]
        at = np.where(groups[at] == groups[row], after_run[at], at)
        row, at = row[at < size], at[at < size]
        yield row, at


def _least_alike(percent: int) -> int:
    """Equal symbols that linked documents have at least, 3.5 standard errors below the expected number."""
    share = percent / 100
    return int(SYMBOLS * share - 3.5 * math.sqrt(SYMBOLS * share * (1 - share)))


def _equal_symbols(symbols: np.ndarray, x: np.ndarray, y: np.ndarray) -> np.ndarray:
    """Number of equal symbols of each pair of rows; a part of the pairs at a time, as signatures are long."""
    equal = np.zeros(len(x), np.int64)
    for at in range(0, len(x), COMPARED // 4):
        part = slice(at, at + COMPARED // 4)
        equal[part] = (symbols[x[part]] == symbols[y[part]]).sum(axis=1)
    return equal


def _likeness(x: np.ndarray, y: np.ndarray, percent: int) -> tuple[np.ndarray, np.ndarray]:
    """About how similar the sets of each pair of sketches are, and whether they can be linked.

    They cannot when the estimate is four standard errors, and one slot, below the threshold.
    A sketch holds a random part of the union, so the error falls as that part grows.
    """
    equal, either, both = np.zeros((3, len(x)))
    for bits in (0x0F, 0xF0):
        p, q = x & bits, y & bits
        equal += ((p == q) & (p > 0)).sum(axis=1)
        either += ((p | q) > 0).sum(axis=1)
        both += ((p > 0) & (q > 0)).sum(axis=1)
    either = np.maximum(either, 1)
    # One in 15 slots whose least hashes differ looks equal all the same.
    estimate = (equal - both / 15) * 15 / 14 / either
    union = -SLOTS * np.log1p(-np.minimum(either, SLOTS - 0.5) / SLOTS)
    share = percent / 100
    variance = share * (1 - share) * np.maximum(1 - either / union, 0) / either + (both - equal) / 14 / either**2
    return estimate, estimate + 4 * np.sqrt(variance) + 1 / either >= share


def _crowded(order: np.ndarray, symbols: np.ndarray, furthest: tuple[np.ndarray, np.ndarray]) -> np.ndarray:
    """Rows whose furthest neighbour still begins like them, so more such rows may follow.

    Of two such rows that are too far apart to be compared, each is found from its own side.
    """
    x, y = furthest
    return x[(order[x] == order[y]) & (symbols[x, :BEGINNING] == symbols[y, :BEGINNING]).all(axis=1)]


def _neighbours(reach: int, least: int, percent: int | None = None):
    """Alike rows of two groups that are each among the other's ``reach`` nearest rows of other groups in the sorted input.

    So a row that stands beside a large group is paired with that group's nearest rows, not with all of them.
    Each is also paired with the other's centre. With ``percent``, rows bring their own and their centre's sketch,
    and only pairs whose sketches allow a link are returned, so a crowd of mere look-alikes makes few. Of each
    group in a crowd that reaches further, one row is paired with itself.
    """

    def linkable(one: np.ndarray, x: np.ndarray, other: np.ndarray, y: np.ndarray) -> np.ndarray:
        parts = [slice(at, at + COMPARED // 16) for at in range(0, len(x), COMPARED // 16)]
        return np.concatenate([np.zeros(0, bool), *(_likeness(one[x[p]], other[y[p]], percent)[1] for p in parts)])

    def sketches_of(batch: pa.RecordBatch, column: str) -> np.ndarray:
        filled = batch[column].fill_null(bytes(SLOTS // 2)).to_pylist() if percent else []
        return np.frombuffer(b"".join(filled), np.uint8).reshape(len(filled), SLOTS // 2)

    def pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        order, (ids, groups, centres) = np.zeros(0, np.int32), np.zeros((3, 0), np.int64)
        symbols = np.zeros((0, SYMBOLS), np.uint8)
        sketches, central_sketches = np.zeros((2, 0, SLOTS // 2), np.uint8)
        rows = max(reach, COMPARED // reach)
        for batch in (batch.slice(at, rows) for batch in batches for at in range(0, batch.num_rows, rows)):
            old = len(ids)
            order = np.concatenate([order, batch["forest_order"].to_numpy()])
            ids = np.concatenate([ids, batch["doc_id"].to_numpy()])
            groups = np.concatenate([groups, batch["group"].to_numpy()])
            centres = np.concatenate([centres, batch["centre"].to_numpy()])
            new = np.frombuffer(b"".join(batch["symbols"].to_pylist()), np.uint8).reshape(-1, SYMBOLS)
            symbols = np.concatenate([symbols, new])
            sketches = np.concatenate([sketches, sketches_of(batch, "sketch")])
            central_sketches = np.concatenate([central_sketches, sketches_of(batch, "centre_sketch")])
            size = len(ids)
            later = list(_next_of_others(groups, reach))
            earlier = [(size - 1 - x, size - 1 - y) for x, y in _next_of_others(groups[::-1], reach)]
            crowd = np.concatenate([_crowded(order, symbols, steps[-1]) for steps in (later, earlier)])
            crowd = crowd[np.unique(groups[crowd], return_index=True)[1]]
            x, y = np.divmod(np.intersect1d(np.concatenate([x * size + y for x, y in later]),
                                            np.concatenate([y * size + x for x, y in earlier]), assume_unique=True), size)
            fresh = (y >= old) & (order[x] == order[y])  # earlier pairs were seen with the batch before
            x, y = x[fresh], y[fresh]
            alike = _equal_symbols(symbols, x, y) >= least
            x, y = x[alike], y[alike]
            to_x, to_y = np.flatnonzero(centres[x] != ids[x]), np.flatnonzero(centres[y] != ids[y])
            # Many neighbours have the same centre, which is looked at once for each row.
            row, of = np.concatenate([x[to_y], y[to_x]]), np.concatenate([y[to_y], x[to_x]])
            first = np.unique(np.unique(centres[of], return_inverse=True)[1] * size + row, return_index=True)[1]
            row, of = row[first], of[first]
            if percent:
                near, central = linkable(sketches, x, sketches, y), linkable(sketches, row, central_sketches, of)
                x, y, row, of = x[near], y[near], row[central], of[central]
            a, b = np.concatenate([ids[x], ids[row], ids[crowd]]), np.concatenate([ids[y], centres[of], ids[crowd]])
            yield pa.RecordBatch.from_arrays([pa.array(np.minimum(a, b)), pa.array(np.maximum(a, b))], ["a", "b"])
            # The nearest rows of the last group and of others: whatever comes next has neighbours among them.
            own = groups == groups[-1]
            kept = np.sort(np.concatenate([np.flatnonzero(own)[-reach:], np.flatnonzero(~own)[-reach:]]))
            order, ids, groups, centres, symbols = (values[kept] for values in (order, ids, groups, centres, symbols))
            if percent:
                sketches, central_sketches = sketches[kept], central_sketches[kept]

    return pairs


def _estimate(percent: int):
    """a, b, their groups and sketches -> a, b, their groups and about how similar their sets are, if they can be linked."""

    def estimate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x, y = (np.frombuffer(b"".join(batch[side].to_pylist()), np.uint8).reshape(-1, SLOTS // 2) for side in ("sketch_a", "sketch_b"))
            similar, linkable = _likeness(x, y, percent)
            pairs = ["a", "b", "group_a", "group_b"]
            yield pa.RecordBatch.from_arrays([*(batch[c] for c in pairs), pa.array(similar)], [*pairs, "estimate"]).filter(pa.array(linkable))

    return estimate


def _row_sets(texts: pa.Array) -> Iterator[np.ndarray]:
    for _, shingles, bounds in shingle_sets(texts):
        for a, b in zip(bounds[:-1], bounds[1:]):
            yield shingles[a:b]


def _confirm(percent: int):
    def confirm(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            linked = []
            for a, b in zip(_row_sets(batch["text_a"]), _row_sets(batch["text_b"])):
                common = len(np.intersect1d(a, b, assume_unique=True))
                linked.append(100 * common >= percent * (len(a) + len(b) - common))
            yield batch.select(["a", "b", "group_a", "group_b"]).filter(pa.array(linked, pa.bool_()))

    return confirm


def _send(df: DataFrame, rows: int | None = None) -> DataFrame:
    """``df`` marked for broadcast if it is small; ``rows`` is the number of its rows where that is known."""
    return F.broadcast(df) if (bounded_count(df, SENT) if rows is None else rows) <= SENT else df


def _centres(links: DataFrame, rows: int) -> DataFrame:
    """doc_id, centre: the most linked document among those that a document is linked to, if it has more links itself."""
    def pairs(*ways: str) -> DataFrame:
        return links.select(F.inline(F.array(*[F.struct(F.col(x).alias("a"), F.col(y).alias("b")) for x, y in ways])))

    degrees, ways = pairs("ab", "ba").groupBy("a").agg(F.count("b").alias("degree")), pairs("ab", "ba", "aa", "bb")
    degrees = degrees.withColumnRenamed("a", "b")
    return (ways.join(_send(degrees, 2 * rows), "b")
            .groupBy(F.col("a").alias("doc_id")).agg(F.max(F.struct("degree", F.col("b").alias("centre"))).alias("most"))
            .select("doc_id", "most.centre"))


def _with_both(pairs: DataFrame, documents: DataFrame, columns: list[str]) -> DataFrame:
    """The pairs with these columns of both documents, named for their side.

    Each document meets its pairs first, so few pairs cost one shuffle of what they need.
    """
    ends = pairs.select(F.inline(F.array(*[
        F.struct(F.col(side).alias("doc_id"), F.lit(side).alias("side"), *pairs.columns) for side in "ab"])))
    documents = documents.select("doc_id", *columns)
    if 2 * bounded_count(pairs, SENT) <= SENT:
        ends = F.broadcast(ends)
    else:  # documents without a pair stay where they are
        documents = restrict_to_keys(documents, ends, ["doc_id"], max_rows=5 * SENT)
    return (documents.join(ends, "doc_id")
            .groupBy(*pairs.columns)
            .agg(*[F.max(F.when(F.col("side") == side, F.col(c))).alias(f"{c}_{side}") for side in "ab" for c in columns]))


def _neighbour_pairs(sets: DataFrame, seen: DataFrame | None, search: int, orders: int, reach: int, percent: int) -> DataFrame:
    """a and b of neighbours in the search's orders, without pairs seen in earlier searches: those were judged then.

    Of each group in a crowd that reaches further, a document is also paired with itself, in every search.
    Searches that read many neighbours have few documents, so these bring their sketches.
    """
    sketched = reach > NEIGHBOURS[1]
    others = ["doc_id", "group", "centre"] + ["sketch", "centre_sketch"] * sketched
    if sketched:
        centres = sets.groupBy(F.col("doc_id").alias("centre")).agg(F.max("sketch").alias("centre_sketch")).checkpoint()
        sets = (sets.join(_send(centres), "centre", "left")
                .withColumn("centre_sketch", F.when(F.col("centre") != F.col("doc_id"), F.col("centre_sketch"))))
    ordered = (sets.select("signature", *others)
               .mapInArrow(_reorder(search, orders, others), "forest_order int, symbols binary, doc_id long, group long, centre long"
                           + ", sketch binary, centre_sketch binary" * sketched)
               .repartitionByRange("forest_order", "symbols", "doc_id")
               .sortWithinPartitions("forest_order", "symbols", "doc_id"))
    pairs = ordered.mapInArrow(_neighbours(reach, _least_alike(percent), percent if sketched else None), "a long, b long").distinct()
    return (pairs if seen is None else pairs.join(_send(seen), ["a", "b"], "left_anti")).checkpoint()


def _groups_of(pairs: DataFrame, grouped: DataFrame) -> DataFrame:
    """The groups that have a document in one of the pairs."""
    paired = pairs.select(F.explode(F.array("a", "b")).alias("doc_id")).distinct().checkpoint()
    return _send(grouped.select("doc_id", "group").join(_send(paired), "doc_id", "left_semi").select("group").distinct().checkpoint())


def _candidates(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs that are not yet in one group and may be linked: a, b, their groups, estimated similarity."""
    return (_with_both(pairs, sets, ["group", "sketch"]).filter("group_a != group_b")
            .mapInArrow(_estimate(percent), "a long, b long, group_a long, group_b long, estimate double").checkpoint())


def _links(pairs: DataFrame, documents: DataFrame, percent: int) -> DataFrame:
    """The pairs whose full sets are similar enough."""
    return (_with_both(pairs, documents, ["text"])
            .mapInArrow(_confirm(percent), "a long, b long, group_a long, group_b long").checkpoint())


def _one_for_each_group(pairs: DataFrame) -> DataFrame:
    """For each group, one pair that leads to another: the one with the smallest group among its neighbours.

    Many groups then choose the same neighbour, so a few turns join them all.
    """
    ways = F.array(*[F.struct(F.col(f"group_{side}").alias("group"), F.struct(
        F.col(f"group_{other}").alias("other"), "a", "b", "group_a", "group_b").alias("way")) for side, other in ("ab", "ba")])
    return (pairs.select(F.inline(ways)).groupBy("group").agg(F.min("way").alias("way"))
            .select("way.a", "way.b", "way.group_a", "way.group_b").distinct().checkpoint())


def _merges(links: DataFrame, rows: int) -> DataFrame:
    """group, into: each linked group and a smaller one that it joins, two steps on where there are two.

    This need not join all that is linked; links between different groups that are left do so in later turns.
    """
    step = (links.select(F.greatest("group_a", "group_b").alias("group"), F.least("group_a", "group_b").alias("to"))
            .groupBy("group").agg(F.min("to").alias("to")))
    further = step.select(F.col("group").alias("to"), F.col("to").alias("further"))
    return (step.join(_send(further, rows), "to", "left")
            .select("group", F.coalesce("further", "to").alias("into")))


def _merged(rows: DataFrame, merges: DataFrame, *columns: str) -> DataFrame:
    """The rows with their groups' new numbers."""
    for column in columns:
        rows = (rows.join(merges.withColumnRenamed("group", column), column, "left")
                .withColumn(column, F.coalesce("into", column)).drop("into"))
    return rows


def _union(frames: list[DataFrame]) -> DataFrame:
    """All rows, in no more partitions than a shuffle has."""
    partitions = int(frames[0].sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return functools.reduce(DataFrame.unionByName, frames).coalesce(partitions)


def _join_groups(pairs: DataFrame, documents: DataFrame, percent: int, few: float) -> tuple[list[DataFrame], int, list[DataFrame]]:
    """The links found among the pairs, their number, and the merges of groups that follow, in their order.

    While more than ``few`` likely pairs are left, each turn tries one for each group;
    then come all that are left.
    """
    links, found, merges = [], 0, []
    apart, rows = None, 0  # links whose groups are not merged yet

    def confirm(chosen: DataFrame) -> int:
        nonlocal apart, rows, found
        links.append(_links(chosen, documents, percent))
        linked = links[-1].count()
        apart = _union([apart, links[-1]]) if rows else links[-1]
        rows, found = rows + linked, found + linked
        return linked

    def merge() -> None:
        nonlocal apart, rows
        merges.append(_send(store_table(_merges(apart, rows))))
        apart = _merged(apart, merges[-1], "group_a", "group_b").filter("group_a != group_b").checkpoint()
        rows = apart.count()

    while (likely := pairs.filter(F.col("estimate") >= percent / 100)).count() > few:
        chosen = _one_for_each_group(likely)
        linked = confirm(chosen)
        merge()
        pairs = pairs.join(_send(chosen.select("a", "b")), ["a", "b"], "left_anti")
        pairs = _merged(pairs, merges[-1], "group_a", "group_b").filter("group_a != group_b").checkpoint()
        if linked < chosen.count() / 4:
            break  # sketches say little here, so further turns would not merge much
    confirm(pairs.drop("estimate"))
    while rows:
        merge()
    return links, found, merges


def _free_disk(spark: SparkSession) -> None:
    """Have shuffle files deleted that no frame needs any more.

    Spark deletes them once the driver's garbage collection has found that out,
    which on a roomy driver happens far too seldom for a search in many turns.
    """
    spark.sparkContext._jvm.System.gc()


def near_duplicate_groups(documents: DataFrame, percent: int = 75) -> DataFrame:
    """doc_id, n_shingles, component_id and kept of every document.

    Two documents are linked when their shingle sets' intersection is at least
    ``percent`` percent of the union; component_id is the smallest doc_id that
    links reach, and that document is kept. A null text is empty; empty texts
    and rows without a doc_id are linked with nothing and kept. Repeated rows
    are exact copies of each other and share the verdict of their doc_id.
    """
    checkpoint_dir(documents.sparkSession)
    documents = documents.select("doc_id", "text")
    signed = documents.mapInArrow(
        _sign, "doc_id long, n_shingles long, sum_a long, sum_b long, signature binary, sketch binary").checkpoint()

    # Documents with equal sets are one row from here on.
    sets = (signed.filter(F.col("doc_id").isNotNull() & (F.col("n_shingles") > 0))
            .groupBy("sum_a", "sum_b").agg(F.min("doc_id").alias("doc_id"), F.max("signature").alias("signature"),
                                          F.max("sketch").alias("sketch"))
            .checkpoint())
    # Groups are numbered by scrambled doc_ids, no two alike, so that a chain of versions in order of doc_id soon merges too.
    groups = sets.select("doc_id").distinct().withColumn("group", F.xxhash64("doc_id"))
    grouped = sets.withColumn("group", F.xxhash64("doc_id")).withColumn("centre", F.col("doc_id"))
    done = []  # sets that have been compared with all that may be linked to them
    total, links, known, seen, idle = sets.count(), None, 0, None, 0
    for turn in itertools.count():
        further = turn - len(FIRST_ORDERS)
        orders, reach = (FIRST_ORDERS[turn], 1) if further < 0 else (ORDERS, NEIGHBOURS[min(further, len(NEIGHBOURS) - 1)])
        beside = _neighbour_pairs(grouped, seen, turn, orders, reach, percent)
        pairs, crowds = beside.filter("a != b"), beside.filter("a = b")
        seen = pairs if seen is None else _union([seen, pairs])
        new, found, merges = _join_groups(_candidates(pairs, grouped, percent), documents, percent, total * FEW)
        if found:
            known += found
            links = _union(new if links is None else [links, *new])
            groups, centres = groups.select("doc_id", "group"), _centres(links, known)
            for merged in merges:
                groups = _merged(groups, merged, "group")
            groups = store_table(groups.join(_send(centres, 2 * known), "doc_id", "left")
                                 .withColumn("centre", F.coalesce("centre", "doc_id")))
            grouped = sets.join(_send(groups), "doc_id").checkpoint()
        if further >= 0:
            idle = 0 if found else idle + 1
            again = _groups_of(crowds if further else _union([seen, crowds]), grouped)
            if idle == 2 or again.isEmpty():
                break
            done.append(store_table(grouped.join(again, "group", "left_anti").select("sum_a", "sum_b", "doc_id", "group")))
            grouped = store_table(grouped.join(again, "group", "left_semi"))
            sets, groups = grouped.drop("group", "centre"), grouped.select("doc_id", "group", "centre").distinct()
        _free_disk(documents.sparkSession)

    # Linked sets, then all documents of each set; equal sets form a group without any other link.
    grouped = _union([grouped.select("sum_a", "sum_b", "doc_id", "group"), *done])
    first = grouped.groupBy("group").agg(F.min("doc_id").alias("component_id")).checkpoint()
    groups = grouped.select("sum_a", "sum_b", "group").join(_send(first), "group").drop("group")
    return (signed.join(groups, ["sum_a", "sum_b"], "left")
            .withColumn("component_id", F.when(F.col("n_shingles") > 0, F.col("component_id")))
            .select("doc_id", "n_shingles", F.when(F.col("doc_id").isNotNull(), F.coalesce("component_id", "doc_id"))
                    .alias("component_id"))
            .withColumn("kept", F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(True))))


def document_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate group of every document."""
    return near_duplicate_groups(spark.read.parquet(f"{data_dir}/documents.parquet"))
