"""Near-duplicate vectors by cosine, with an inverted multi-index.

Both halves of a vector are quantised on their own, so that few centroids give
many cells.  A vector lives in its nearest cell and visits others by summed
distance of the halves, nearest first, as far as a neighbour at the lowest
cosine may lie; how far that is comes from made-up neighbours of a sample.
Vectors that meet are compared exactly.

Large groups of near copies would be compared with themselves.  Such a clump
has a centre so near to all its members that any two of them must be near
enough: they are counted, not compared.
"""

from __future__ import annotations

import heapq
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickforge.llm.components import connected_components, cut_lineage
from tickforge.llm.multi_index import distances, kmeans

#: Vectors that live in a cell, or visit it, for each task that compares them.
BLOCK = 4096
#: Vectors of the sample that one centroid stands for, at least.
FITTED = 64
LIVES, VISITS = 1, 2
PLACED = "line BIGINT, vec_id BIGINT, label STRING, embedding ARRAY<FLOAT>, clump INT, home INT, visits ARRAY<INT>"
DEALT = PLACED + ", cell INT, seat INT, role INT"


class Book(NamedTuple):
    """Centroids of both halves, and how much farther than the nearest cell to go."""

    first: np.ndarray
    second: np.ndarray
    margin: float


def unit_rows(lists: pa.Array) -> np.ndarray:
    """Vectors of length 1, in double precision, from lists of equal size without nulls."""
    if isinstance(lists, pa.ChunkedArray):
        lists = lists.combine_chunks()
    rows = lists.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(lists), -1)
    # Dividing by the largest value first keeps squares from overflowing or vanishing.
    rows = rows / abs(rows).max(axis=1, keepdims=True)
    return rows / np.sqrt(np.einsum("ij,ij->i", rows, rows))[:, None]


def half_distances(points: np.ndarray, book: Book) -> tuple[np.ndarray, np.ndarray]:
    half = points.shape[1] // 2
    return distances(points[:, :half], book.first), distances(points[:, half:], book.second)


def cells_within(first: np.ndarray, second: np.ndarray, margin: float) -> list[int]:
    """Cells by summed distance of the halves, until one lies ``margin`` beyond the nearest."""
    rows, columns = first.argsort().tolist(), second.argsort().tolist()
    a, b = first[rows].tolist(), second[columns].tolist()
    heap, cells, last = [(a[0] + b[0], 0, 0)], [], a[0] + b[0] + margin
    while heap and heap[0][0] <= last:
        _, i, j = heapq.heappop(heap)
        cells.append(rows[i] * len(b) + columns[j])
        if j + 1 < len(b):
            heapq.heappush(heap, (a[i] + b[j + 1], i, j + 1))
        if not j and i + 1 < len(a):
            heapq.heappush(heap, (a[i + 1] + b[0], i + 1, 0))
    return cells


def fit_book(points: np.ndarray, centroids: int, least: float, recall: float) -> Book:
    """Centroids for ``points``, and the margin at which ``recall`` of the pairs at cosine ``least`` meet."""
    half = points.shape[1] // 2
    book = Book(kmeans(points[:, :half], centroids), kmeans(points[:, half:], centroids), 0.0)
    aside = np.random.default_rng(0).standard_normal(points.shape)
    aside -= (aside * points).sum(axis=1, keepdims=True) * points
    aside /= np.maximum(np.linalg.norm(aside, axis=1, keepdims=True), 1e-300)
    near = half_distances(points, book), half_distances(least * points + np.sqrt(1 - least**2) * aside, book)

    def detour(here, there) -> np.ndarray:
        """How much farther than its nearest cell a vector must go to the home of the other."""
        return sum(np.take_along_axis(h, t.argmin(axis=1)[:, None], 1)[:, 0] - h.min(axis=1) for h, t in zip(here, there))

    # One of the two has to visit the other.
    return book._replace(margin=float(np.quantile(np.minimum(detour(*near), detour(*near[::-1])), recall)) + 1e-9)


def clump_centres(points: np.ndarray, reach: float, members: int = 16) -> np.ndarray:
    """Centres of the sample's groups of ``members`` or more within cosine ``reach``."""
    near, centres = points @ points.T >= reach, []
    sizes = near.sum(axis=1)
    while len(sizes) and sizes.max() >= members:
        group = np.flatnonzero(near[sizes.argmax()])
        centre = points[group].mean(axis=0)
        centres.append(centre / np.linalg.norm(centre))
        sizes -= near[:, group].sum(axis=1)
        near[:, group] = False
        sizes[group] = 0
    return np.array(centres).reshape(len(centres), points.shape[1])


def compare(table: pa.Table, least: float) -> pa.Table:
    """Links between the vectors that live in a cell and those that visit it.

    Returns ``(line, n, vec_id, linked)`` for each vector with links: their
    number and the smallest id that they lead to.  Where two vectors visit
    each other, the pair counts in one of the two places only.
    """
    table = table.sort_by("vec_id")
    line, ids, clump, home, role = (table[c].to_numpy() for c in ("line", "vec_id", "clump", "home", "role"))
    points, cell = unit_rows(table["embedding"]), table["cell"][0].as_py()
    lives, visitors = np.flatnonzero(role & LIVES), np.flatnonzero(role & VISITS)
    visits = table["visits"].combine_chunks().take(pa.array(lives))
    lengths = visits.value_lengths().to_numpy()
    seen = visits.flatten().to_numpy()
    returns = np.zeros((len(lives), max(home.max(), seen.max(initial=0)) + 1), bool)
    returns[np.repeat(np.arange(len(lives)), lengths), seen] = True

    links, lowest = np.zeros(len(ids), np.int64), np.arange(len(ids))
    for k in range(0, len(visitors), 512):
        part = visitors[k : k + 512]
        near = points[part] @ points[lives].T >= least
        near &= (clump[part, None] != clump[lives]) | (clump[part, None] < 0)
        earlier = (cell < home[part, None]) | ((cell == home[part, None]) & (line[lives] < line[part, None]))
        near &= earlier | ~returns[:, home[part]].T
        links[part] += near.sum(axis=1)
        links[lives] += near.sum(axis=0)
        for x in np.flatnonzero(near.any(axis=1)):
            met = lowest[np.append(lives[near[x]], part[x])]
            if met.min() != met.max():
                lowest[np.isin(lowest, met)] = met.min()
    found = np.flatnonzero(links)
    return pa.table({"line": line[found], "n": links[found], "vec_id": ids[found], "linked": ids[lowest[found]]})


def near_duplicate_vectors(
    table: DataFrame,
    least: float = 0.93,
    recall: float = 0.99,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
    label_column: str = "label",
    sample_rows: int = 4096,
) -> DataFrame:
    """Groups of vectors with equal labels that are linked by a cosine of ``least`` or more.

    Returns ``(vec_id, n_links, component_id)``, one row for each row of
    ``table``: how many other vectors it is linked with, and the smallest id
    that links lead to, its own included.  Rows without id or label, and
    vectors that are null or zero, hold null or non-finite values or have
    another length than most, link with nothing.  Equal vectors are linked,
    repeated rows too; rows that share an id share its group.

    Centroids and the search margin come from at most ``sample_rows``
    vectors, the first by a hash of their ids; all vectors are indexed.  No
    pair below ``least`` is linked; ``recall`` is the share of the pairs just
    at ``least`` that the index finds, and nearer ones are found more often.
    """
    rows = table.select(
        table[id_column].cast("bigint").alias("vec_id"),
        table[label_column].cast("string").alias("label"),
        table[vector_column].cast("array<float>").alias("embedding"),
    )
    usable = (
        "vec_id IS NOT NULL AND label IS NOT NULL AND exists(embedding, x -> x <> 0)"
        " AND forall(embedding, x -> x IS NOT NULL AND NOT isnan(x) AND abs(x) < float('inf'))"
    )
    vectors = rows.where(usable)
    sample = vectors.orderBy(F.xxhash64("vec_id"), "vec_id").limit(sample_rows).select("embedding").toArrow()["embedding"]
    lengths = np.array([len(v) for v in sample])
    size = int(np.bincount(lengths).argmax()) if len(lengths) else 0
    points = unit_rows(sample.filter(pa.array(lengths == size))) if size else np.zeros((0, 0))

    # Labels with more vectors than a block get cells that hold about a block each.
    crowded = vectors.groupBy("label").count().where(F.col("count") > BLOCK).collect()  # one in BLOCK rows at most
    limit = max(1, len(points) // FITTED)
    centroids = {label: min(1 << -(-(-(-n // BLOCK) - 1).bit_length() // 2), limit) for label, n in crowded}
    books = {k: fit_book(points, k, least, recall) for k in sorted({1, *centroids.values()})} if size else {}
    # Two vectors within half the angle of a centre are within the whole angle of each other.
    reach = np.sqrt((1 + least) / 2) + 1e-9
    centres = clump_centres(points, reach)

    def place(batches):
        for batch in batches:
            kept = np.flatnonzero(batch["embedding"].is_valid())
            clumps, homes = np.full(len(batch), -1, np.int32), np.zeros(len(batch), np.int32)
            visits = [None] * len(batch)
            if len(kept):
                found, wanted = unit_rows(batch["embedding"].take(pa.array(kept))), batch["label"].to_pylist()
                where = found
                if len(centres):
                    scores = found @ centres.T
                    clumps[kept] = np.where(scores.max(axis=1) >= reach, scores.argmax(axis=1), -1)
                    # A clump lives in one cell.
                    where = np.where(clumps[kept, None] >= 0, centres[clumps[kept]], found)
                of_book = np.array([centroids.get(wanted[i], 1) for i in kept])
                for k in np.unique(of_book):
                    part, book = np.flatnonzero(of_book == k), books[k]
                    first, second = half_distances(where[part], book)
                    homes[kept[part]] = first.argmin(axis=1) * len(book.second) + second.argmin(axis=1)
                    for i, a, b in zip(kept[part].tolist(), *half_distances(found[part], book)):
                        visits[i] = sorted({*cells_within(a, b, book.margin), int(homes[i])})
            added = pa.array(clumps), pa.array(homes), pa.array(visits, pa.list_(pa.int32()))
            names = ["line", "vec_id", "label", "embedding", "clump", "home", "visits"]
            yield pa.RecordBatch.from_arrays([*batch.columns, *added], names)

    fits = F.expr(usable) & (F.size("embedding") == size)
    numbered = rows.select(
        F.monotonically_increasing_id().alias("line"), "vec_id", "label", F.when(fits, F.col("embedding")).alias("embedding")
    )
    placed = cut_lineage(numbered.mapInArrow(place, PLACED))
    usable_rows = placed.where("embedding IS NOT NULL")

    # Each of these lists has at most one entry for so many vectors or visits.
    clumps = usable_rows.where("clump >= 0").groupBy("label", "clump", "home").agg(
        F.count("*").alias("n"), F.min("vec_id").alias("lowest")
    ).where(F.col("n") > BLOCK // 4).toArrow().to_pylist()
    large = {(c["label"], c["clump"]) for c in clumps}
    main = {(c["label"], c["home"]): c["clump"] for c in sorted(clumps, key=lambda c: c["n"])}

    def split(cells: DataFrame) -> dict:
        """Into how many parts the vectors of each crowded cell are dealt."""
        counts = cells.groupBy("label", "cell").count().where(F.col("count") > BLOCK).collect()
        return {(label, cell): -(-n // BLOCK) for label, cell, n in counts}

    living = split(usable_rows.select("label", F.col("home").alias("cell")))
    visiting = split(usable_rows.select("label", F.explode("visits").alias("cell")))

    def deal(batches):
        for batch in batches:
            rows, cells, seats, roles, clumps, visits = [], [], [], [], [], []
            columns = [batch[c].to_pylist() for c in ("line", "label", "clump", "home", "visits")]
            for i, (line, label, clump, home, seen) in enumerate(zip(*columns)):
                clump = clump if (label, clump) in large else -1
                if clump >= 0 and main.get((label, home)) == clump:
                    # The others of the cell come to its largest clump.
                    seen = [c for c in seen if c != home]
                for cell in {home, *seen}:
                    parts, turns = living.get((label, cell), 1), visiting.get((label, cell), 1)
                    taken: dict[int, int] = {}
                    if cell == home:
                        taken = {line % parts * turns + t: LIVES for t in range(turns)}
                    if cell in seen:
                        for p in range(parts):
                            seat = p * turns + line % turns
                            taken[seat] = taken.get(seat, 0) | VISITS
                    for seat, role in taken.items():
                        rows.append(i)
                        cells.append(cell)
                        seats.append(seat)
                        roles.append(role)
                        clumps.append(clump)
                        visits.append(seen)
            sent = batch.take(pa.array(rows, pa.int64()))
            added = (pa.array(clumps, pa.int32()), sent["home"], pa.array(visits, pa.list_(pa.int32())))
            yield pa.RecordBatch.from_arrays(
                [*sent.columns[:4], *added, *(pa.array(c, pa.int32()) for c in (cells, seats, roles))],
                ["line", "vec_id", "label", "embedding", "clump", "home", "visits", "cell", "seat", "role"],
            )

    dealt = usable_rows.mapInArrow(deal, DEALT).groupBy("label", "cell", "seat")

    def compare_cell(table: pa.Table) -> pa.Table:
        return compare(table, least)

    compared = dealt.applyInArrow(compare_cell, "line BIGINT, n BIGINT, vec_id BIGINT, linked BIGINT")
    if clumps:
        sizes = table.sparkSession.createDataFrame(
            [(c["label"], c["clump"], c["n"] - 1, c["lowest"]) for c in clumps], "label STRING, clump INT, n BIGINT, linked BIGINT"
        )
        within = usable_rows.select("line", "vec_id", "label", "clump").join(F.broadcast(sizes), ["label", "clump"])
        compared = compared.unionByName(within.select("line", "n", "vec_id", "linked"))
    compared = cut_lineage(compared)
    groups = connected_components(compared.select("vec_id", "linked"))
    counts = compared.groupBy("line").agg(F.sum("n").alias("n_links"))
    return (
        placed.select("line", "vec_id")
        .join(counts, "line", "left")
        .join(groups, F.col("vec_id") == F.col("node"), "left")
        .select(
            "vec_id",
            F.coalesce("n_links", F.lit(0)).cast("bigint").alias("n_links"),
            F.coalesce("component", "vec_id").alias("component_id"),
        )
    )
