"""A gated recurrent unit (GRU) language model with a class-factored hierarchical softmax.

There are `side` classes of `side` slots each. A frequent token has its own slot, while rarer tokens share a slot as
the leaves of a binary tree. P(token | state) is the product of the probabilities, all given the hidden state, of its
class, its slot and the branch taken at each internal node above it. The cost per token is therefore logarithmic in
the vocabulary size, and only the weights on the token's path are used. Token 0 ends a text. As an input it starts the
next text and resets the hidden state; otherwise the state carries over between windows of `WINDOW` steps.

Throughout, `units` are token ids, `cells` is the hidden size and `forks` are the weights of internal tree nodes.
"""

import math
from collections.abc import Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np

END_TOKEN_ID = 0
WINDOW = 32
TRAIN_BATCH_SIZE = 256
# Number of texts scored per batch. Unlike the training batch size, it does not affect the result.
SCORING_BATCH_SIZE = 512
# Added to a row's mean squared gradient, so that a rare token changes an embedding or tree node only slightly.
INPUT_DAMPING, FORK_DAMPING = 1e-5, 0.01
# Stored as arrays because numpy takes about as long to convert a Python scalar as to apply it to one batched step.
ONE, TWO, MINUS_TWO = (np.array(number, np.float32) for number in (1, 2, -2))


class Layers(NamedTuple):
    """Per-layer views of the flat weight vector.

    Gates are ordered reset, update, candidate. The last output layer predicts the class, and the last column of
    `forks` holds the biases.
    """

    inputs: np.ndarray
    forks: np.ndarray
    recurrent: np.ndarray
    outputs: np.ndarray
    biases: np.ndarray


class WeightTables(NamedTuple):
    """The weights as matrices: one row per token, one row per internal node, and a column of shared weights."""

    inputs: np.ndarray
    forks: np.ndarray
    common: np.ndarray


class SparseRows(NamedTuple):
    """Unique row indices into a table (`places`) and the values for those rows."""

    places: np.ndarray
    values: np.ndarray


class Paths(NamedTuple):
    """Each token's slot and its leaf in that slot's binary tree, where node n has children 2n and 2n + 1.

    The weights of a slot's internal node n are in row `fork_rows[bases[slot] + n]`.
    """

    slots: np.ndarray
    leaves: np.ndarray
    bases: np.ndarray
    fork_rows: np.ndarray

    @classmethod
    def by_mass(cls, freqs: np.ndarray, n_slots: int) -> "Paths":
        """Assign tokens to slots in descending order of frequency.

        Each slot gets an equal share of the remaining probability mass, and at least one token.
        """
        order = np.argsort(-freqs, kind="stable")
        cum_freqs = np.append(0, np.cumsum(freqs[order]))
        bounds = [0]
        for n_left in range(n_slots, 1, -1):
            cutoff = (
                cum_freqs[bounds[-1]] + (cum_freqs[-1] - cum_freqs[bounds[-1]]) / n_left
            )
            bounds.append(
                np.clip(
                    np.searchsorted(cum_freqs, cutoff, "right") - 1,
                    bounds[-1] + 1,
                    len(freqs) - n_left + 1,
                )
            )
        starts = np.array(bounds)
        sizes = np.diff([*bounds, len(freqs)])
        slots, leaves = np.empty((2, len(freqs)), np.int32)
        slots[order] = np.repeat(np.arange(n_slots), sizes)
        leaves[order] = np.arange(len(freqs)) + np.repeat(sizes - starts, sizes)
        return cls(
            slots,
            leaves,
            starts - np.arange(n_slots) - 1,
            np.arange(len(freqs) - n_slots, dtype=np.int32),
        )

    def climb(
        self, units: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Traverse the trees from leaf to root.

        For each level, yield the indices of the `units` that still have a parent node, the parents' weight rows and
        the branches taken (0 for left, 1 for right).
        """
        indices = np.arange(len(units))
        nodes = self.leaves.take(units)
        bases = self.bases.take(self.slots.take(units))
        while n_active := np.count_nonzero(has_parent := nodes > 1):
            active = slice(n_active) if has_parent[:n_active].all() else has_parent
            indices = indices[active]
            nodes = nodes[active]
            bases = bases[active]
            branches, nodes = nodes & 1, nodes >> 1
            yield indices, self.fork_rows.take(bases + nodes), branches


class Trace(NamedTuple):
    """Cached forward activations, indexed by step, gate, sequence and hidden unit. Reused across windows."""

    states: np.ndarray
    entering: np.ndarray
    recalled: np.ndarray
    gates: np.ndarray

    @classmethod
    def empty(cls, n_steps: int, state: np.ndarray) -> "Trace":
        gates = np.empty((n_steps, 3, *state.shape), state.dtype)
        return cls(*np.empty((3, n_steps, *state.shape), state.dtype), gates)


class Network(NamedTuple):
    side: int
    cells: int
    weights: np.ndarray
    paths: Paths

    @classmethod
    def untrained(
        cls, token_freqs: np.ndarray, cells: int, seed: int = 0, side: int | None = None
    ) -> "Network":
        """Initialize a network to predict the unigram distribution. Without `side`, `token_freqs` must be square."""
        side = side or len(token_freqs)
        freqs = token_freqs.ravel()
        paths = Paths.by_mass(freqs, side**2)
        n_nodes = len(freqs) - side**2
        size = (
            3 * cells * len(freqs)
            + (cells + 1) * n_nodes
            + sum(map(math.prod, _shared_weight_shapes(side, cells)))
        )
        network = cls(side, cells, np.zeros(size, np.float32), paths)
        rng = np.random.default_rng(seed)
        layers = network.layers()
        rng.standard_normal(dtype=np.float32, out=network.tables().inputs)
        layers.inputs[:] *= 0.1
        layers.inputs[1] += np.linspace(-0.5, 1.5, cells)
        layers.recurrent[:] = rng.normal(
            0, 0.5 / np.sqrt(cells), layers.recurrent.shape
        )
        slot_freqs = np.bincount(paths.slots, freqs).reshape(side, side)
        slot_freqs = np.vstack([slot_freqs, slot_freqs.sum(axis=1)])
        layers.biases[:] = np.log(slot_freqs / slot_freqs.sum(axis=1, keepdims=True))[
            ..., None
        ]
        branch_freqs = np.zeros((n_nodes, 2))
        for units, rows, branches in paths.climb(np.arange(len(freqs))):
            np.add.at(branch_freqs.reshape(-1), 2 * rows + branches, freqs[units])
        layers.forks[:, -1] = np.log(branch_freqs[:, 1] / branch_freqs[:, 0])
        return network

    def tables(self, vector: np.ndarray | None = None) -> WeightTables:
        n_inputs = 3 * self.cells * len(self.paths.slots)
        n_shared = sum(map(math.prod, self._shapes))
        inputs, nodes, shared = np.split(
            self.weights if vector is None else vector, [n_inputs, -n_shared]
        )
        return WeightTables(
            inputs.reshape(-1, 3 * self.cells),
            nodes.reshape(-1, self.cells + 1),
            shared[:, None],
        )

    def layers(self, tables: WeightTables | None = None) -> Layers:
        inputs, nodes, shared = tables or self.tables()
        parts = np.split(
            shared, np.cumsum([math.prod(shape) for shape in self._shapes])[:-1]
        )
        return Layers(
            inputs.reshape(-1, 3, self.cells).swapaxes(0, 1),
            nodes,
            *map(np.reshape, parts, self._shapes),
        )

    def part(self, units: np.ndarray) -> tuple["Network", WeightTables]:
        """Return a copy restricted to `units`, and the indices of the rows it takes from each table.

        `units` must be in ascending order. The copy renumbers them starting from `END_TOKEN_ID`.
        """
        is_visited = np.zeros(len(self.paths.fork_rows), bool)
        tables = self.tables()
        for _, rows, _ in self.paths.climb(units):
            is_visited[rows] = True
        row_indices = WeightTables(
            units, np.flatnonzero(is_visited), np.arange(len(tables.common))
        )
        weights = np.concatenate(
            [
                table.take(rows, axis=0).ravel()
                for table, rows in zip(tables, row_indices)
            ]
        )
        node_rows = (np.cumsum(is_visited, dtype=np.int32) - 1)[self.paths.fork_rows]
        paths = Paths(
            self.paths.slots[units],
            self.paths.leaves[units],
            self.paths.bases,
            node_rows,
        )
        return self._replace(weights=weights, paths=paths), row_indices

    @property
    def _shapes(self) -> list[tuple[int, ...]]:
        return _shared_weight_shapes(self.side, self.cells)


def log_likelihoods(
    network: Network, units: np.ndarray, offsets: np.ndarray
) -> np.ndarray:
    """Return the natural log probability of each text `units[offsets[i]:offsets[i + 1]]`, ending in `END_TOKEN_ID`."""
    layers = network.layers()
    lengths = np.diff(offsets)
    totals = np.zeros(len(offsets) - 1)
    by_length = np.argsort(-lengths, kind="stable")
    for batch in np.split(
        by_length, np.arange(SCORING_BATCH_SIZE, len(lengths), SCORING_BATCH_SIZE)
    ):
        state = np.zeros((len(batch), network.cells), network.weights.dtype)
        start = 0
        while len(batch := batch[lengths[batch] > start]):
            # Lengthen the window as texts finish, to amortize numpy's per-call overhead.
            steps = np.arange(
                start - 1,
                min(
                    start + WINDOW * SCORING_BATCH_SIZE // len(batch), lengths[batch[0]]
                ),
            )[:, None]
            window = units.take(offsets[batch] + steps, mode="wrap").astype(np.intp)
            states = _forward_inference(layers, window[:-1], state[: len(batch)])
            log_probs = _target_log_probs(layers, network.paths, states, window[1:])
            totals[batch] += np.where(steps[1:] < lengths[batch], log_probs, 0).sum(
                axis=0, dtype=float
            )
            state, start = states[-1], start + len(states)
    return totals


def train(
    network: Network, units: np.ndarray, learning_rate: float, min_updates: int
) -> Network:
    """Train a copy of the network on a stream of whole texts, using Adam and truncated backpropagation through time.

    The stream is split into a batch of parallel sequences. A short stream is repeated to reach `min_updates` updates.
    Input embeddings and tree nodes are updated only in windows that use them, so each update skips most weights.
    """
    batch_size = int(np.clip(len(units) // (WINDOW * min_updates), 1, TRAIN_BATCH_SIZE))
    n_windows = -(-len(units) // (batch_size * WINDOW))
    shape = batch_size, n_windows, WINDOW
    inputs, targets = (
        np.resize(stream, shape).transpose(1, 2, 0).copy()
        for stream in (np.roll(units, 1), units)
    )
    network = network._replace(weights=network.weights.copy())
    tables = network.tables()
    layers = network.layers()
    avg_grad, avg_sq_grad = np.zeros((2, *tables.common.shape), np.float32)
    n_updates = max(n_windows, min_updates)
    input_optimizer = _SparseRowOptimizer(tables.inputs, INPUT_DAMPING, n_updates)
    node_optimizer = _SparseRowOptimizer(tables.forks, FORK_DAMPING, n_updates)
    zero_state = np.zeros((batch_size, network.cells), np.float32)
    trace = Trace.empty(WINDOW, zero_state)
    for step in range(n_updates):
        window = step % n_windows
        state = trace.states[-1] if window else zero_state
        input_grads, node_grads, (_, grad) = _compute_gradients(
            layers, network.paths, inputs[window], targets[window], state, trace
        )
        avg_grad += 0.1 * (grad - avg_grad)
        avg_sq_grad += 0.01 * (grad * grad - avg_sq_grad)
        lr = (
            learning_rate
            * min(1.0, 2 * (1 - step / n_updates))
            * (batch_size / TRAIN_BATCH_SIZE) ** 0.25
        )
        lr *= (1 - 0.99 ** (step + 1)) ** 0.5
        tables.common[:] -= (
            lr
            / (1 - 0.9 ** (step + 1))
            * avg_grad
            / (np.sqrt(avg_sq_grad) + 1e-7 * WINDOW * batch_size)
        )
        input_optimizer.take(input_grads, lr, step)
        node_optimizer.take(node_grads, lr, step)
    return network


def loss_and_gradient(
    network: Network, inputs: np.ndarray, targets: np.ndarray, state: np.ndarray
) -> tuple[float, np.ndarray, np.ndarray]:
    """Return the mean loss, its gradient and the final hidden state for a window of shape (steps, batch)."""
    layers = network.layers()
    trace = Trace.empty(len(inputs), state)
    sparse_grads = _compute_gradients(
        layers, network.paths, inputs, targets, state, trace
    )
    grad = np.zeros_like(network.weights)
    for table, (rows, values) in zip(network.tables(grad), sparse_grads):
        table[rows] = values
    return (
        -_target_log_probs(layers, network.paths, trace.states, targets).mean(),
        grad / targets.size,
        trace.states[-1],
    )


class _SparseRowOptimizer:
    """Sparse row-wise RMSProp: no momentum, and one running mean of squared gradients per row."""

    def __init__(self, table: np.ndarray, damping: float, n_updates: int) -> None:
        self.table, self.damping = table, damping
        self.squares = np.zeros(len(table), np.float32)
        self.last_updates = np.zeros(len(table), np.int32)
        self.decays = 0.99 ** np.arange(n_updates, dtype=np.float32)

    def take(self, grads: SparseRows, lr: float, step: int) -> None:
        rows, values = grads
        avg_sq_grad = self.squares.take(rows) * self.decays.take(
            step - self.last_updates.take(rows)
        )
        avg_sq_grad += 0.01 / values.shape[1] * np.einsum("ij,ij->i", values, values)
        self.squares[rows], self.last_updates[rows] = avg_sq_grad, step
        values *= (-lr / np.sqrt(avg_sq_grad + self.damping))[:, None]
        values += self.table.take(rows, axis=0)
        row_dtype = f"V{values.itemsize * values.shape[1]}"
        self.table.view(row_dtype).put(rows, values.view(row_dtype))


def _compute_gradients(
    layers: Layers,
    paths: Paths,
    inputs: np.ndarray,
    targets: np.ndarray,
    state: np.ndarray,
    trace: Trace,
) -> list[SparseRows]:
    """Return the sparse gradients of a window's summed loss for each table in `WeightTables`."""
    inputs = inputs.astype(np.intp)
    targets = targets.astype(np.intp).ravel()
    states = _forward_with_trace(layers, inputs, state, trace).reshape(len(targets), -1)
    output_grads, bias_grads, state_grads = _slot_gradients(
        layers, states, paths.slots.take(targets)
    )
    node_grads = _branch_gradients(layers, paths, states, targets, state_grads)
    recurrent_grads = _backpropagate(
        layers, inputs, trace, state_grads.reshape(trace.states.shape)
    )
    shared = np.concatenate([recurrent_grads, output_grads, bias_grads], axis=None)[
        :, None
    ]
    return [
        _input_gradients(inputs, trace.gates, len(paths.slots)),
        node_grads,
        SparseRows(np.arange(len(shared)), shared),
    ]


def _target_log_probs(
    layers: Layers, paths: Paths, states: np.ndarray, targets: np.ndarray
) -> np.ndarray:
    """Return log P(target | state), with shape (steps, batch)."""
    states = states.reshape(targets.size, -1)
    units = targets.ravel()
    log_probs = _predict(layers, states, paths.slots.take(units)) + _branch_log_probs(
        layers, paths, states, units
    )
    return log_probs.reshape(targets.shape)


def _shared_weight_shapes(side: int, cells: int) -> list[tuple[int, ...]]:
    return [(3, cells, cells), (side + 1, side, cells), (side + 1, side, 1)]


def _scaled_sigmoid_inplace(values: np.ndarray, scale: np.ndarray) -> None:
    """Compute `scale * (1 + tanh(values)) / 2` in place using `exp`, which may overflow harmlessly."""
    values *= MINUS_TWO
    np.exp(values, out=values)
    values += ONE
    np.divide(scale, values, out=values)


def _invert_permutation(order: np.ndarray) -> np.ndarray:
    inverse = np.empty_like(order)
    inverse[order] = np.arange(len(order))
    return inverse


def _unique_with_inverse(
    rows: np.ndarray, n_rows: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the unique `rows` in ascending order and their inverse indices, like `np.unique` but without sorting."""
    is_used = np.zeros(n_rows, bool)
    ranks = np.empty(n_rows, np.intp)
    is_used[rows] = True
    unique_rows = np.flatnonzero(is_used)
    ranks[unique_rows] = np.arange(len(unique_rows))
    return unique_rows, ranks.take(rows)


def _view_as_complex(values: np.ndarray) -> np.ndarray:
    """View even-length rows as complex numbers, so that a scatter-add processes two values at a time."""
    return (
        values
        if values.shape[-1] % 2
        else values.view(np.result_type(values, np.complex64))
    )


def _gate_row_indices(units: np.ndarray) -> np.ndarray:
    """Map (steps, batch) token ids to (steps, gates, batch) indices into a table with a row per token and gate."""
    return 3 * units[:, None] + np.arange(3)[:, None]


def _find_sequence_starts(inputs: np.ndarray) -> list[list[int]]:
    """Return, for each step, the batch indices at which a new text starts."""
    starts = [[] for _ in inputs]
    for flat_index in np.flatnonzero(inputs == END_TOKEN_ID).tolist():
        starts[flat_index // inputs.shape[1]].append(flat_index % inputs.shape[1])
    return starts


def _gru_step(
    layers: Layers,
    rows: np.ndarray,
    prev_state: np.ndarray,
    gates: np.ndarray,
    mixed: np.ndarray,
    state: np.ndarray,
) -> np.ndarray:
    """Run one GRU step, writing to `gates`, `mixed` (the recurrent projection) and `state`, and return `state`."""
    sigmoid_gates, candidate = gates[:2], gates[2]
    layers.inputs.swapaxes(0, 1).reshape(-1, state.shape[1]).take(
        rows, axis=0, out=gates, mode="clip"
    )
    np.matmul(prev_state, layers.recurrent, out=mixed)
    sigmoid_gates += mixed[:2]
    _scaled_sigmoid_inplace(sigmoid_gates, ONE)
    candidate += np.multiply(gates[0], mixed[2], out=state)
    _scaled_sigmoid_inplace(candidate, TWO)
    candidate -= ONE
    np.subtract(prev_state, candidate, out=state)
    state *= gates[1]
    state += candidate
    return state


def _forward_inference(
    layers: Layers, inputs: np.ndarray, state: np.ndarray
) -> np.ndarray:
    """Return a window's hidden states without caching activations. Each sequence must hold a single text."""
    states = np.empty((len(inputs), *state.shape), state.dtype)
    gates, hidden_proj = np.empty((2, 3, *state.shape), state.dtype)
    with np.errstate(over="ignore"):
        for rows, next_state in zip(_gate_row_indices(inputs), states):
            state = _gru_step(layers, rows, state, gates, hidden_proj, next_state)
    return states


def _forward_with_trace(
    layers: Layers, inputs: np.ndarray, state: np.ndarray, trace: Trace
) -> np.ndarray:
    """Run the forward pass, caching activations in `trace`, and return the hidden states."""
    hidden_proj = np.empty_like(trace.gates[0])
    steps = zip(_gate_row_indices(inputs), _find_sequence_starts(inputs), *trace)
    with np.errstate(over="ignore"):
        for rows, starts, next_state, prev_state, candidate_proj, gates in steps:
            prev_state[:] = state
            for batch_index in starts:
                prev_state[batch_index] = 0
            state = _gru_step(layers, rows, prev_state, gates, hidden_proj, next_state)
            candidate_proj[:] = hidden_proj[2]
    return trace.states


def _backpropagate(
    layers: Layers, inputs: np.ndarray, trace: Trace, state_grads: np.ndarray
) -> np.ndarray:
    """Overwrite the gates in `trace` with their gradients, and return the recurrent weight gradients."""
    recurrent_t = layers.recurrent.transpose(0, 2, 1).copy()
    proj_grads, prev_state_grads = np.empty(
        (2, *trace.gates[0].shape), state_grads.dtype
    )
    hidden_grad, direct_grad, candidate_grad, scratch = np.zeros(
        (4, *state_grads[0].shape), state_grads.dtype
    )
    reset_grad, update_grad, candidate_proj_grad = proj_grads
    step_grads = np.empty((len(inputs), *recurrent_t.shape), recurrent_t.dtype)
    starts = _find_sequence_starts(inputs)
    for step in reversed(range(len(inputs))):
        gates = trace.gates[step]
        prev_state = trace.entering[step]
        reset = gates[0]
        update = gates[1]
        candidate = gates[2]
        hidden_grad += state_grads[step]
        np.multiply(hidden_grad, update, out=direct_grad)
        np.subtract(hidden_grad, direct_grad, out=candidate_grad)
        np.add(candidate_grad, candidate_grad, out=update_grad)
        update_grad *= update
        update_grad *= np.subtract(prev_state, candidate, out=scratch)
        candidate *= candidate
        pre_tanh_grad = np.subtract(ONE, candidate, out=candidate)
        pre_tanh_grad *= candidate_grad
        np.multiply(pre_tanh_grad, reset, out=candidate_proj_grad)
        np.add(candidate_proj_grad, candidate_proj_grad, out=reset_grad)
        reset_grad *= np.subtract(ONE, reset, out=reset)
        reset_grad *= trace.recalled[step]
        gates[:2] = proj_grads[:2]
        np.matmul(proj_grads.mT, prev_state, out=step_grads[-1 - step])
        np.matmul(proj_grads, recurrent_t, out=prev_state_grads)
        np.add(prev_state_grads[0], prev_state_grads[1], out=hidden_grad)
        hidden_grad += prev_state_grads[2]
        hidden_grad += direct_grad
        for batch_index in starts[step]:
            hidden_grad[batch_index] = 0
    return step_grads.sum(axis=0).mT


def _input_gradients(
    inputs: np.ndarray, gate_grads: np.ndarray, n_units: int
) -> SparseRows:
    units, inverse = _unique_with_inverse(inputs, n_units)
    grads = np.zeros((len(units), 3, gate_grads.shape[-1]), gate_grads.dtype)
    flat_grads = _view_as_complex(grads).reshape(-1)
    step_grads = _view_as_complex(gate_grads)
    width = step_grads.shape[-1]
    columns = np.tile(np.arange(width), inputs.shape[1]) + width * np.arange(3)[:, None]
    for row_offsets, values in zip(3 * width * inverse, step_grads):
        np.add.at(
            flat_grads, (row_offsets.repeat(width) + columns).ravel(), values.ravel()
        )
    return SparseRows(units, grads.reshape(len(units), -1))


def _sort_by_depth_desc(
    paths: Paths, targets: np.ndarray
) -> tuple[np.ndarray, list[int]]:
    """Return the indices that sort `targets` by descending tree depth, and how many targets reach each level."""
    depths = np.frexp(paths.leaves.take(targets))[1] - 1
    sizes = len(targets) - np.cumsum(np.bincount(depths))[:-1]
    return np.argsort(-depths.astype(np.int8), kind="stable"), sizes.tolist()


def _iter_branch_decisions(
    layers: Layers,
    paths: Paths,
    states: np.ndarray,
    targets: np.ndarray,
    sizes: list[int],
) -> Iterator[tuple[np.ndarray, ...]]:
    """Yield node rows, node weights, branch signs and log probabilities for the first `sizes[i]` targets at level i."""
    nodes = paths.leaves.take(targets)
    bases = paths.bases.take(paths.slots.take(targets))
    features = np.empty((len(states), layers.forks.shape[1]), states.dtype)
    zeros = np.zeros(len(states), states.dtype)
    features[:, :-1], features[:, -1] = states, 1
    for size in sizes:
        signs = (nodes[:size] & 1).astype(states.dtype) * TWO - ONE
        nodes = nodes[:size] >> 1
        rows = bases[:size] + nodes
        if len(layers.forks) < len(paths.fork_rows):
            rows = paths.fork_rows.take(rows).astype(np.intp)
        weights = layers.forks.take(rows, axis=0)
        logits = np.einsum("ij,ij->i", weights, features[:size]) * signs
        yield rows, weights, signs, np.minimum(logits, zeros[:size]) - np.log(
            ONE + np.exp(-np.abs(logits))
        )


def _branch_log_probs(
    layers: Layers, paths: Paths, states: np.ndarray, targets: np.ndarray
) -> np.ndarray:
    """Return log P(target | target slot, state)."""
    order, sizes = _sort_by_depth_desc(paths, targets)
    in_tree = order[: max(sizes, default=0)]
    totals = np.zeros(len(order), states.dtype)
    for *_, log_probs in _iter_branch_decisions(
        layers, paths, states.take(in_tree, axis=0), targets.take(in_tree), sizes
    ):
        totals[: len(log_probs)] += log_probs
    return totals.take(_invert_permutation(order))


def _branch_gradients(
    layers: Layers,
    paths: Paths,
    states: np.ndarray,
    targets: np.ndarray,
    state_grads: np.ndarray,
) -> SparseRows:
    """Add the branch loss's contribution to `state_grads` in place, and return the tree node gradients."""
    order, sizes = _sort_by_depth_desc(paths, targets)
    if not sizes:
        return SparseRows(order[:0], np.zeros_like(layers.forks[:0]))
    states = states.take(order[: sizes[0]], axis=0)
    targets = targets.take(order[: sizes[0]])
    feature_grads = np.zeros((len(order), layers.forks.shape[1]), states.dtype)
    visited_rows = []
    logit_grads = []
    for rows, weights, signs, log_probs in _iter_branch_decisions(
        layers, paths, states, targets, sizes
    ):
        visited_rows.append(rows)
        logit_grads.append((np.exp(log_probs) - ONE) * signs)
        weights *= logit_grads[-1][:, None]
        feature_grads[: len(rows)] += weights
    state_grads += feature_grads.take(_invert_permutation(order), axis=0)[:, :-1]
    node_rows, inverse = _unique_with_inverse(
        np.concatenate(visited_rows), len(layers.forks)
    )
    return SparseRows(
        node_rows, _tree_node_gradients(states, logit_grads, inverse, len(node_rows))
    )


def _tree_node_gradients(
    states: np.ndarray,
    logit_grads: list[np.ndarray],
    node_ids: np.ndarray,
    n_nodes: int,
) -> np.ndarray:
    """Sum the weight and bias gradients per node. Each level's `logit_grads` correspond to a prefix of `states`."""
    columns = _view_as_complex(states).T.copy()
    sizes = list(map(len, logit_grads))
    logit_grads = np.concatenate(logit_grads)
    factors = logit_grads.repeat(columns.itemsize // logit_grads.itemsize)
    sums = np.zeros((len(columns), n_nodes), columns.dtype)
    for column, column_sums in zip(columns, sums):
        values = np.concatenate([column[:size] for size in sizes])
        values.view(factors.dtype)[:] *= factors
        np.add.at(column_sums, node_ids, values)
    grads = np.zeros((n_nodes, states.shape[1] + 1), states.dtype)
    _view_as_complex(grads[:, :-1])[:] = sums.T
    np.add.at(grads[:, -1], node_ids, logit_grads)
    return grads


def _group_by_slot(
    side: int, targets: np.ndarray
) -> tuple[np.ndarray, list[tuple[list[tuple[int, slice]], np.ndarray]]]:
    """Return the indices that sort the target slots, and the two softmax stages: class, then slot within class.

    Each stage holds (output layer, slice of sorted targets) pairs and the flat indices of the labels in its logits.
    """
    order = np.argsort(targets.astype(np.min_scalar_type(side**2 - 1)), kind="stable")
    counts = np.bincount(targets, minlength=side**2)
    bounds = pairwise([0, *np.cumsum(counts)[side - 1 :: side].tolist()])
    class_groups = [
        (layer, slice(start, end))
        for layer, (start, end) in enumerate(bounds)
        if start < end
    ]
    labels = np.array(np.divmod(np.arange(side**2), side))
    label_indices = (labels * len(order)).repeat(counts, axis=1) + np.arange(len(order))
    return order, list(zip([[(side, slice(None))], class_groups], label_indices))


def _scores(
    layers: Layers, states: np.ndarray, groups: list[tuple[int, slice]]
) -> np.ndarray:
    """Return one column of logits per state, shifted so that its maximum is zero."""
    logits = np.empty((layers.outputs.shape[1], len(states)), states.dtype)
    for layer, rows in groups:
        np.add(
            layers.outputs[layer] @ states[rows].T,
            layers.biases[layer],
            out=logits[:, rows],
        )
    logits -= logits.max(axis=0)
    return logits


def _predict(layers: Layers, states: np.ndarray, targets: np.ndarray) -> np.ndarray:
    """Return log P(target slot | state)."""
    order, stages = _group_by_slot(layers.outputs.shape[1], targets)
    states, log_probs = states.take(order, axis=0), np.zeros(len(order), states.dtype)
    for groups, label_indices in stages:
        logits = _scores(layers, states, groups)
        log_probs += logits.take(label_indices)
        log_probs -= np.log(np.exp(logits, out=logits).sum(axis=0))
    return log_probs.take(_invert_permutation(order))


def _slot_gradients(
    layers: Layers, states: np.ndarray, targets: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Return the gradients of the slot loss with respect to the output weights, biases and hidden states."""
    order, stages = _group_by_slot(layers.outputs.shape[1], targets)
    states, state_grads = states.take(order, axis=0), np.empty(
        (len(stages), *states.shape), states.dtype
    )
    output_grads = np.zeros_like(layers.outputs)
    bias_grads = np.zeros_like(layers.biases)
    for (groups, label_indices), state_grad in zip(stages, state_grads):
        scores = _scores(layers, states, groups)
        scores *= 1 / np.exp(scores, out=scores).sum(axis=0)
        scores.reshape(-1)[label_indices] -= 1
        for layer, rows in groups:
            logit_grads = scores[:, rows]
            np.matmul(logit_grads, states[rows], out=output_grads[layer])
            logit_grads.sum(axis=1, keepdims=True, out=bias_grads[layer])
            np.matmul(logit_grads.T, layers.outputs[layer], out=state_grad[rows])
    return (
        output_grads,
        bias_grads,
        np.add(*state_grads, out=state_grads[0]).take(
            _invert_permutation(order), axis=0
        ),
    )
