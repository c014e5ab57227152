"""A small neural network that predicts a token from its left and right context.

The context embeddings feed one hidden layer, followed by a hierarchical softmax: tokens are the
leaves of a Huffman tree, and each internal node is a logistic classifier over its two children.
A prediction therefore evaluates only about ten nodes and is still exactly normalised.
"""

import heapq

import numpy as np

from dewline.llm.batches import run_start_mask, ranges

CONTEXT_RADIUS = 2
EMBEDDING_DIM = 8
# The last hidden unit is fixed at 1 to provide the bias term for each internal node.
HIDDEN_DIM = 16
LEARNING_RATE = 0.1


class HuffmanTree:
    """Stores each token's path in the tree and each internal node's count-based prior log-odds."""

    def __init__(self, counts: np.ndarray):
        num_leaves = len(counts)
        heap = [(count, node) for node, count in enumerate(counts.tolist())]
        heapq.heapify(heap)
        parent = np.full(2 * num_leaves - 1, -1)
        sign = np.ones(2 * num_leaves - 1, np.float32)
        self.log_odds = np.zeros(num_leaves - 1, np.float32)
        for internal_node in range(num_leaves - 1):
            (left_count, left), (right_count, right) = heapq.heappop(
                heap
            ), heapq.heappop(heap)
            parent[left] = parent[right] = internal_node
            sign[left], self.log_odds[internal_node] = -1, np.log(
                right_count / left_count
            )
            heapq.heappush(heap, (left_count + right_count, num_leaves + internal_node))

        steps, token, node = [], np.arange(num_leaves), np.arange(num_leaves)
        while len(node):
            steps.append((token, parent[node], sign[node]))
            node = num_leaves + parent[node]
            token, node = token[parent[node] >= 0], node[parent[node] >= 0]
        tokens, nodes, signs = map(np.concatenate, zip(*steps))
        order = np.argsort(tokens, kind="stable")
        self.nodes = nodes[order].astype(np.min_scalar_type(num_leaves))
        self.turns = signs[order]
        self.depths = np.bincount(tokens)
        self.starts = np.cumsum(self.depths) - self.depths


class WindowNetwork:
    """A context-window model whose weight matrices are views of one flat vector.

    The id after the last token is the padding id, used at text boundaries.
    """

    def __init__(self, tree: HuffmanTree, weights: np.ndarray | None = None):
        self.tree, self.edge = tree, len(tree.depths)
        shapes = [
            (self.edge + 1, EMBEDDING_DIM),
            (2 * CONTEXT_RADIUS * EMBEDDING_DIM, HIDDEN_DIM),
            (self.edge - 1, HIDDEN_DIM),
        ]
        ends = np.cumsum([rows * columns for rows, columns in shapes])
        self.weights = (
            np.zeros(ends[-1], np.float32) if weights is None else weights.astype("f4")
        )
        layer_weights = np.split(self.weights, ends[:-1])
        self.embeddings, self.mixing, self.choices = map(
            np.reshape, layer_weights, shapes
        )
        self.squares = [np.ones(rows, np.float32) for rows, _ in shapes]
        if weights is None:
            rng = np.random.default_rng(0)
            self.embeddings[:] = rng.normal(0, 0.1, shapes[0])
            self.mixing[:] = rng.normal(0, 0.3, shapes[1])
            self.choices[:, -1] = tree.log_odds

    def windows(
        self, ids: np.ndarray, offsets: np.ndarray, positions: np.ndarray
    ) -> np.ndarray:
        """Return the context ids for `positions`, padded at the text boundaries in `offsets`."""
        text_idx = np.searchsorted(offsets, positions, "right")
        context_idx = positions[:, None] + np.array(
            [*range(-CONTEXT_RADIUS, 0), *range(1, CONTEXT_RADIUS + 1)]
        )
        in_bounds = (context_idx >= offsets[text_idx - 1, None]) & (
            context_idx < offsets[text_idx, None]
        )
        windows = np.where(in_bounds, ids.take(context_idx, mode="clip"), self.edge)
        return windows.astype(np.min_scalar_type(self.edge))

    def log_probabilities(self, windows: np.ndarray, targets: np.ndarray) -> np.ndarray:
        """Return the natural log probability of each target given its context window."""
        *_, path_starts, margins = self._forward(windows, targets)
        return -np.add.reduceat(np.log(1 + np.exp(-margins)), path_starts)

    def learn(self, windows: np.ndarray, targets: np.ndarray) -> None:
        """Apply one Adagrad update to increase the log-likelihood of the targets."""
        inputs, hidden, path_hidden, path_idx, node_weights, path_starts, margins = (
            self._forward(windows, targets)
        )
        logit_grad = (self.tree.turns[path_idx] / (1 + np.exp(margins)))[:, None]
        hidden_grad = np.add.reduceat(logit_grad * node_weights, path_starts) * (
            1 - hidden * hidden
        )
        input_grad = (hidden_grad @ self.mixing.T).reshape(-1, EMBEDDING_DIM)
        gradients = (
            _sum_gradients_by_row(windows.ravel(), input_grad),
            (np.arange(len(self.mixing)), inputs.T @ hidden_grad),
            _sum_gradients_by_row(self.tree.nodes[path_idx], logit_grad * path_hidden),
        )
        matrices = self.embeddings, self.mixing, self.choices
        for matrix, accumulator, (rows, gradient) in zip(
            matrices, self.squares, gradients
        ):
            accumulator[rows] += (
                np.einsum("ij,ij->i", gradient, gradient) / gradient.shape[1]
            )
            matrix[rows] += (
                gradient * (LEARNING_RATE / np.sqrt(accumulator[rows]))[:, None]
            )

    def _forward(
        self, windows: np.ndarray, targets: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        inputs = self.embeddings.take(windows, axis=0).reshape(len(windows), -1)
        hidden = np.tanh(inputs @ self.mixing)
        hidden[:, -1] = 1
        depths = self.tree.depths[targets]
        path_idx = ranges(self.tree.starts[targets], depths)
        path_hidden = np.repeat(hidden, depths, axis=0)
        node_weights = self.choices.take(self.tree.nodes.take(path_idx), axis=0)
        margins = np.einsum(
            "ij,ij->i", path_hidden, node_weights
        ) * self.tree.turns.take(path_idx)
        path_starts = np.cumsum(depths) - depths
        return (
            inputs,
            hidden,
            path_hidden,
            path_idx,
            node_weights,
            path_starts,
            margins.clip(-80, 80),
        )


def _sum_gradients_by_row(
    rows: np.ndarray, gradients: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct row indices and the summed gradient for each."""
    order = np.argsort(rows, kind="stable")
    group_starts = np.flatnonzero(run_start_mask(rows := rows[order]))
    return rows[group_starts], np.add.reduceat(
        gradients.take(order, axis=0), group_starts
    )
