"""Sums, cosine similarity and top-k selection over dense vectors."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast

_QUERY_BATCH_SIZE = 512
# Bounds the size of the owner-by-product matrix, regardless of the input batch size.
_PRODUCT_BATCH_SIZE = 2048


def to_matrix(
    vectors: pa.Array | pa.ChunkedArray, dtype: type = np.float64
) -> np.ndarray:
    """Convert a vector column to a matrix with one row per non-null vector."""
    values = pc.list_flatten(vectors).to_numpy(zero_copy_only=False)
    return values.astype(dtype, copy=False).reshape(
        len(vectors) - vectors.null_count, -1
    )


def to_vectors(matrix: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(
        np.arange(len(matrix) + 1, dtype=np.int32) * matrix.shape[1], matrix.ravel()
    )


def unit(matrix: np.ndarray) -> np.ndarray:
    """L2-normalize each row. Zero rows stay zero, so their cosine similarities are 0."""
    matrix = matrix.astype(np.float64, copy=False)
    norms = np.sqrt(np.einsum("ij,ij->i", matrix, matrix))
    return matrix / np.where(norms > 0, norms, 1.0)[:, None]


def top_k_indices(values: np.ndarray, k: int) -> np.ndarray:
    """Return the column indices of each row's ``k`` largest values, unsorted."""
    k = min(k, values.shape[1])
    return np.argpartition(values, -k, axis=1)[:, -k:]


def ranking_key(scores: np.ndarray, positions: np.ndarray) -> np.ndarray:
    """Build a numeric sort key from the score rounded to six decimals, with ties favoring the lower position."""
    return np.rint(scores * 1e6) * (positions.max(initial=0) + 1.0) - positions


def sum_by_owner(
    batches: Iterator[pa.RecordBatch], owners: pa.Array
) -> Iterator[pa.RecordBatch]:
    """Compute the weighted sum of a partition's vectors per owner.

    Each input row holds a product's ``embedding`` and its ``shares``, a list of (owner, n) pairs.
    """
    sums = 0.0
    counts = np.zeros(len(owners), np.int64)
    for batch in (
        chunk
        for source in batches
        for chunk in pa.table(source).to_batches(_PRODUCT_BATCH_SIZE)
    ):
        owner_ids, share_counts = pc.list_flatten(batch["shares"]).flatten()
        indices = (
            pc.index_in(owner_ids, owners).to_numpy(),
            pc.list_parent_indices(batch["shares"]).to_numpy(),
        )
        weights = np.zeros((len(owners), len(batch)))
        np.add.at(weights, indices, share_counts.to_numpy())
        np.add.at(counts, indices[0], share_counts.to_numpy())
        sums = sums + weights @ to_matrix(batch["embedding"])
    if counts.any():
        yield pa.record_batch(
            {"owner": owners, "n": counts, "vector_sum": to_vectors(sums)}
        ).filter(counts > 0)


def listed_cosines(
    embeddings: pa.Array, lists: pa.Array, owners: pa.Array, tastes: np.ndarray
) -> pa.Array:
    """Compute each product's cosine similarity to the normalized taste vector of every owner in its list.

    The similarity is 0 if either vector is missing.
    """
    if len(lists) > _PRODUCT_BATCH_SIZE:
        chunks = (
            slice(start, start + _PRODUCT_BATCH_SIZE)
            for start in range(0, len(lists), _PRODUCT_BATCH_SIZE)
        )
        return pa.concat_arrays(
            [
                listed_cosines(embeddings[chunk], lists[chunk], owners, tastes)
                for chunk in chunks
            ]
        )
    scores = np.zeros((len(embeddings), len(owners) + 1))
    has_vector = embeddings.is_valid().to_numpy(zero_copy_only=False)
    if has_vector.any():
        scores[has_vector, :-1] = unit(to_matrix(embeddings)) @ tastes.T
    owner_indices = (
        pc.index_in(pc.list_flatten(lists), owners).fill_null(len(owners)).to_numpy()
    )
    offsets = np.concatenate([[0], np.cumsum(pc.list_value_length(lists).to_numpy())])
    return pa.ListArray.from_arrays(
        offsets, scores[pc.list_parent_indices(lists).to_numpy(), owner_indices]
    )


def score_tile(queries: pa.Table, products: pa.Table, k: int | None) -> pa.Table:
    """Compute cosine similarities between a tile's taste vectors and product embeddings.

    Return the top ``k`` products per owner, or all pairs if ``k`` is None.
    """
    if not (len(queries) and len(products)):
        empty_columns = [
            queries["owner"][:0],
            products["product_code"][:0],
            np.empty(0),
        ]
        return pa.table(empty_columns, ["owner", "product_code", "style_score"])
    products = products.sort_by("product_code")
    codes = products["product_code"].combine_chunks()
    embeddings = unit(to_matrix(products["embedding"]))
    positions = np.arange(len(products))
    results = []
    for batch in queries.combine_chunks().to_batches(_QUERY_BATCH_SIZE):
        tastes = unit(to_matrix(batch["taste"]))
        if k is None:
            # Slower than matrix multiplication, but identical vectors get bit-identical scores.
            scores = np.einsum("ij,kj->ik", tastes, embeddings)
            indices = np.broadcast_to(positions, scores.shape)
        else:
            scores = tastes @ embeddings.T
            indices = top_k_indices(ranking_key(scores, positions), k)
        results.append(
            _build_match_batch(
                batch["owner"],
                codes,
                indices,
                np.take_along_axis(scores, indices, axis=1),
            )
        )
    return pa.Table.from_batches(results)


def score_cells(queries: pa.Table, products: pa.Table, k: int | None) -> pa.Table:
    """Run :func:`score_tile` on each product ``cell`` against the queries that list it in their ``cells``."""
    queries = queries.combine_chunks()
    query_indices = pc.list_parent_indices(queries["cells"])
    probed_cells = pc.list_flatten(queries["cells"])
    results = [score_tile(queries[:0], products[:0], k)]
    for cell in pc.unique(products["cell"]):
        cell_queries = queries.take(query_indices.filter(pc.equal(probed_cells, cell)))
        results.append(
            score_tile(
                cell_queries, products.filter(pc.equal(products["cell"], cell)), k
            )
        )
    return pa.concat_tables(results)


def _build_match_batch(
    owners: pa.Array, codes: pa.Array, indices: np.ndarray, scores: np.ndarray
) -> pa.RecordBatch:
    return pa.record_batch(
        {
            "owner": owners.take(np.repeat(np.arange(len(owners)), indices.shape[1])),
            "product_code": codes.take(indices.ravel()),
            "style_score": scores.ravel(),
        }
    )


def mix_leaders(
    batches: Iterator[pa.RecordBatch], percents: np.ndarray, names: list[str], k: int
) -> Iterator[pa.RecordBatch]:
    """Yield each batch's top ``k`` rows per context for every weighting in ``percents``; ties favor the earlier row.

    Each input row holds a context, a product and the score components to be weighted.
    """
    for batch in batches:
        scores = (
            np.column_stack([column.to_numpy() for column in batch.columns[2:]])
            @ percents.T
            / 100
        )
        contexts = pc.dictionary_encode(batch["context"])
        groups = positions_by_value(
            contexts.indices.to_numpy(), len(contexts.dictionary)
        )
        top_rows = np.hstack(
            [
                group[top_k_indices(ranking_key(scores[group].T, group), k)]
                for group in groups
            ]
        )
        rows, mix_ids = top_rows.ravel(), np.repeat(
            np.arange(len(percents)), top_rows.shape[1]
        )
        keys = {name: batch[name].take(rows) for name in batch.column_names[:2]}
        yield pa.record_batch(
            {
                **keys,
                **dict(zip(names, percents[mix_ids].T)),
                "final_score": scores[rows, mix_ids],
            }
        )


def nearest_cells(vectors: np.ndarray, centroids: np.ndarray, count: int) -> np.ndarray:
    """Find each vector's ``count`` nearest normalized centroids by cosine similarity; ties favor the lower index."""
    batches = _split_batches(vectors, _QUERY_BATCH_SIZE) or [vectors]
    cells = np.arange(len(centroids))
    return np.vstack(
        [
            top_k_indices(ranking_key(unit(batch) @ centroids.T, cells), count).astype(
                np.int32
            )
            for batch in batches
        ]
    )


def _split_batches(values: np.ndarray, size: int) -> list[np.ndarray]:
    return [values[start : start + size] for start in range(0, len(values), size)]


def assign_shards(centroids: np.ndarray, sizes: np.ndarray, limit: int) -> np.ndarray:
    """Assign a shard ID to each cell, so that cells with nearby centroids tend to share a shard.

    Cells are recursively bisected along their first principal component until each shard holds at most ``limit``
    products or a single cell.
    """

    def split(cells: np.ndarray) -> list[np.ndarray]:
        if len(cells) == 1 or sizes[cells].sum() <= limit:
            return [cells]
        centered = centroids[cells] - centroids[cells].mean(axis=0)
        direction = np.linalg.svd(centered, full_matrices=False)[2][0]
        return [
            shard
            for half in np.array_split(cells[np.argsort(centered @ direction)], 2)
            for shard in split(half)
        ]

    shards = np.empty(len(centroids), np.int32)
    for shard_id, cells in enumerate(split(np.arange(len(centroids)))):
        shards[cells] = shard_id
    return shards


def read_broadcast_uncached(broadcast: Broadcast) -> tuple:
    """Load a broadcast from the executor's local file without caching it.

    Accessing ``value`` would cache the chunk in every Python worker, until each worker held all chunks. Encrypted
    broadcasts have no such file and fall back to ``value``.
    """
    path = getattr(broadcast, "_path", None)
    return broadcast.load_from_path(path) if path else broadcast.value


@dataclass(frozen=True)
class CellIndex:
    """An inverted file (IVF) index: sorted product codes, cell centroids and a chunked reader for the embeddings.

    Each chunk from ``pieces`` holds its products' positions in ``codes``, their cells (-1 if never listed) and their
    embeddings. Only one chunk is in memory at a time. A product's ``place`` is its offset in the concatenated chunks.
    """

    codes: pa.Array
    centres: np.ndarray
    pieces: Callable[[], Iterable[tuple[np.ndarray, np.ndarray, np.ndarray]]]

    def search(self, batch: pa.RecordBatch, probes: int, k: int) -> pa.RecordBatch:
        """Rank the products in the cells nearest to each query, skipping queries whose vector is zero.

        A query is either a ``taste`` vector or a ``history`` of (place, n) pairs.
        """
        tastes = unit(
            to_matrix(batch["taste"])
            if "taste" in batch.column_names
            else self._tastes(batch["history"])
        )
        is_nonzero = tastes.any(axis=1)
        batch = batch.filter(is_nonzero)
        indices, scores = self._best(
            tastes[is_nonzero], probes, min(k, len(self.codes))
        )
        order = np.argsort(-ranking_key(scores, indices), axis=1)
        indices = np.take_along_axis(indices, order, axis=1)
        scores = np.take_along_axis(scores, order, axis=1)
        ranks = np.tile(np.arange(1, order.shape[1] + 1, dtype=np.int32), len(batch))
        return _build_match_batch(
            batch["owner"], self.codes, indices, scores
        ).append_column("rank", pa.array(ranks))

    def _best(
        self, tastes: np.ndarray, probes: int, k: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the positions and cosine similarities of each query's top ``k`` products in its probed cells.

        Products are ranked as in :func:`score_tile`.
        """
        probe_mask = np.zeros((len(self.centres), len(tastes)), bool)
        for rows in _split_batches(np.arange(len(tastes)), _QUERY_BATCH_SIZE):
            probe_mask[
                nearest_cells(tastes[rows], self.centres, probes), rows[:, None]
            ] = True
        # Running top k per query, initialized below the minimum cosine similarity.
        scores = np.full((len(tastes), k), -2.0)
        positions = np.zeros((len(tastes), k), np.int64)
        for cell, members, unit_vectors in self._cells():
            for query_rows in _split_batches(
                np.flatnonzero(probe_mask[cell]), _QUERY_BATCH_SIZE
            ):
                cosines = tastes[query_rows] @ unit_vectors.T
                can_improve = np.rint(cosines.max(axis=1) * 1e6) >= np.rint(
                    scores[query_rows].min(axis=1) * 1e6
                )
                rows, cosines = query_rows[can_improve], cosines[can_improve]
                candidates = np.hstack(
                    [positions[rows], np.broadcast_to(members, cosines.shape)]
                )
                cosines = np.hstack([scores[rows], cosines])
                top_k = top_k_indices(ranking_key(cosines, candidates), k)
                positions[rows], scores[rows] = (
                    np.take_along_axis(x, top_k, axis=1) for x in (candidates, cosines)
                )
        return positions, scores

    def _cells(self) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """Yield each cell with its members' positions and unit vectors. Large cells are split into batches."""
        for positions, cells, embeddings in self.pieces():
            for cell in np.unique(cells[cells >= 0]):
                for members in _split_batches(
                    np.flatnonzero(cells == cell), _PRODUCT_BATCH_SIZE
                ):
                    yield cell, positions[members], unit(embeddings[members])

    def _tastes(self, histories: pa.Array) -> np.ndarray:
        offsets, counts = (
            field.to_numpy() for field in pc.list_flatten(histories).flatten()
        )
        owners = pc.list_parent_indices(histories).to_numpy()
        chunk_start = 0
        tastes = np.zeros((len(histories), self.centres.shape[1]))
        for _, _, embeddings in self.pieces():
            in_chunk = (offsets >= chunk_start) & (
                offsets < chunk_start + len(embeddings)
            )
            for rows in _split_batches(np.flatnonzero(in_chunk), _QUERY_BATCH_SIZE):
                unique_owners, starts = np.unique(owners[rows], return_index=True)
                weighted = embeddings[offsets[rows] - chunk_start] * counts[
                    rows, None
                ].astype(np.float64)
                tastes[unique_owners] += np.add.reduceat(weighted, starts)
            chunk_start += len(embeddings)
        return tastes


def positions_by_value(values: np.ndarray, count: int) -> list[np.ndarray]:
    """Return the indices at which each value from 0 to ``count - 1`` occurs."""
    return np.split(
        np.argsort(values, kind="stable"),
        np.cumsum(np.bincount(values, minlength=count))[:-1],
    )
