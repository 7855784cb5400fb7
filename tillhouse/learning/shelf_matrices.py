"""Per-task matrix operations for the recommender, vectorized over all shelves (product clusters).

Each input row holds a customer's total purchase count (`history`), the `shelves` they bought from
and their purchase count per shelf (`bought`).
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

_PURCHASE_BATCH_SIZE = 512
_CUSTOMER_BATCH_SIZE = 1_024

# Relaxes the pruning threshold so rounding may admit an extra candidate but never drops a valid one.
_TOLERANCE_FACTOR = 1 - 1e-9


@dataclass(frozen=True)
class ShelfAssigner:
    """Assigns products to shelves. `usual` is the baseline evidence share, indexed by shelf ID."""

    usual: np.ndarray
    points: int
    damping: int
    prior_expectation: float

    def best_shelves(self, baskets: pa.Table, assignments: pa.Table) -> pa.Table:
        """Return the best shelf for each product in a block, given the current `assignments`."""
        basket_idx, purchased_ids = _flatten_list_column(baskets["products"])
        product_ids, inverse_idx = np.unique(purchased_ids, return_inverse=True)
        shelf_by_product = dict(
            zip(assignments["product_id"].to_pylist(), assignments["shelf"].to_pylist())
        )
        current_shelves = np.array(
            [shelf_by_product.get(pid, -1) for pid in product_ids.tolist()]
        )

        evidence = np.zeros(len(product_ids) * len(self.usual), np.int64)
        profiles = baskets.select(["history", "shelves", "bought"]).combine_chunks()
        for start in range(0, len(basket_idx), _PURCHASE_BATCH_SIZE):
            batch = profiles.take(basket_idx[start : start + _PURCHASE_BATCH_SIZE])
            row_idx, shelf_ids = _flatten_list_column(batch["shelves"])
            product_idx = inverse_idx[start + row_idx]
            co_purchases = _flatten_list_column(batch["bought"])[1] - (
                shelf_ids == current_shelves[product_idx]
            )
            weights = (
                co_purchases
                * self.points
                / (batch["history"].to_numpy()[row_idx] + self.damping)
            )
            np.add.at(
                evidence,
                product_idx * len(self.usual) + shelf_ids,
                np.ceil(weights).astype(np.int64),
            )

        evidence = evidence.reshape(len(product_ids), len(self.usual))
        expected = evidence.sum(axis=1, keepdims=True) * self.usual
        z_scores = (evidence - expected) / np.sqrt(
            expected + self.prior_expectation * self.points
        )
        z_scores[evidence == 0] = -np.inf
        # Break ties by the highest shelf ID.
        best_shelf_ids = len(self.usual) - 1 - z_scores[:, ::-1].argmax(axis=1)
        has_evidence = evidence.any(axis=1)
        return pa.table(
            {
                "product_id": product_ids[has_evidence],
                "shelf": best_shelf_ids[has_evidence],
            }
        )


@dataclass(frozen=True)
class CandidateSelector:
    """Computes the search depth per shelf needed to find a customer's top `count` products.

    `shelves` is sorted ascending. Its first entry represents the whole catalog and always has zero
    preference weight. `pulls[i, j]` is the preference weight that a purchase on shelf i adds to
    shelf j. `heads` holds the shares of each shelf's top products, padded with at least one zero.
    """

    shelves: np.ndarray
    shelf_shares: np.ndarray
    pulls: np.ndarray
    heads: np.ndarray
    count: int
    points: int
    prior_purchases: int

    def depths(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Yield the preference weight (`pull`) and `depth` per customer and candidate `shelf`."""
        for batch in batches:
            for start in range(0, len(batch), _CUSTOMER_BATCH_SIZE):
                yield self._depths(batch.slice(start, _CUSTOMER_BATCH_SIZE))

    def _depths(self, customers: pa.RecordBatch) -> pa.RecordBatch:
        history = customers["history"].to_numpy()
        customer_idx, shelf = _flatten_list_column(customers["shelves"])
        num_bought = np.zeros((len(customers), len(self.shelves)), np.int64)
        num_bought[customer_idx, np.searchsorted(self.shelves, shelf)] = (
            _flatten_list_column(customers["bought"])[1]
        )
        num_bought[:, 0] = history
        preferences = num_bought.astype(np.float64) @ self.pulls
        lift = preferences / self.points / self.shelf_shares
        weights = (self.prior_purchases + lift) / (
            self.prior_purchases + 2 * history[:, None]
        )

        min_shares = (
            self._sure_score(num_bought, weights)[:, None] * _TOLERANCE_FACTOR / weights
        )
        depth = np.column_stack(
            [
                np.searchsorted(-shares, -bounds, "right")
                for shares, bounds in zip(self.heads, min_shares.T)
            ]
        )
        is_truncated = depth >= self.heads.shape[1] - 1
        depth = np.where(
            is_truncated,
            num_bought + self.count,
            np.minimum(depth, num_bought + self.count),
        )
        customer_idx, shelf = candidate_idx = np.nonzero(depth)
        return pa.record_batch(
            {
                "customer_key": customers["customer_key"].take(customer_idx),
                "history": history[customer_idx],
                "shelf": self.shelves[shelf],
                "pull": preferences[candidate_idx].astype(np.int64),
                "depth": depth[candidate_idx],
            }
        )

    def _sure_score(self, num_bought: np.ndarray, weights: np.ndarray) -> np.ndarray:
        """Return a lower bound on the scores of each customer's top `count` unbought products.

        Assumes the worst case, in which the customer bought each shelf's most popular products.
        """
        # Zero out the catalog row, since it duplicates the products on the other shelves.
        top_shares = self.heads * (np.arange(len(self.shelves)) > 0)[:, None]
        customer_idx = np.arange(len(num_bought))
        last_position = top_shares.shape[1] - 1
        positions = np.minimum(num_bought, last_position)
        next_scores = weights * top_shares[np.arange(len(self.shelves)), positions]
        lower_bound = np.full(len(num_bought), np.inf)
        for _ in range(self.count):
            best_idx = customer_idx, next_scores.argmax(axis=1)
            lower_bound = next_scores[best_idx]
            positions[best_idx] = np.minimum(positions[best_idx] + 1, last_position)
            next_scores[best_idx] = (
                weights[best_idx] * top_shares[best_idx[1], positions[best_idx]]
            )
        return lower_bound


def _flatten_list_column(
    column: pa.Array | pa.ChunkedArray,
) -> tuple[np.ndarray, np.ndarray]:
    """Flatten a list column into parallel arrays of row indices and values."""
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    row_idx = np.repeat(np.arange(len(column)), column.value_lengths().to_numpy())
    return row_idx, column.flatten().to_numpy().astype(np.int64)
