"""A minimal acyclic finite-state transducer from words to token ids (Mihov and Maurel, 2001).

Each arc consumes one byte of a word and emits ids as soon as they are unambiguous. Equivalent
states are then stored only once, so words share both prefixes and suffixes. The arcs are stored
in a single Arrow file, which all workers on a machine share through memory mapping.
"""

from collections.abc import Mapping, Sequence
from os.path import commonprefix

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from fitloom.llm.batches import lengths_to_offsets, concat_strings, find_sorted, joined

# Words never contain spaces, so a space serves as the terminator and its arc leads to the final state.
_END, _FINAL = " ", 0

# An arc's key is state * 256 + input byte. The start state has the highest id.
_ARC_SCHEMA = pa.schema(
    {"key": pa.int64(), "target": pa.int64(), "ids": pa.list_(pa.int32())}
)


def compile_lexicon(entries: Mapping[str, Sequence[int]]) -> bytes:
    """Compile a mapping from words to token ids into the bytes of a lexicon file."""
    state_ids = {(): _FINAL}
    pending_states, prev_word = [[]], b""

    def minimize_suffix(depth: int) -> None:
        """Finalise states past ``depth``, which no later word reaches: hoist common output and reuse equivalent states."""
        while len(pending_states) > depth + 1:
            arcs = pending_states.pop()
            prefix = (
                arcs[0][2]
                if len(arcs) == 1
                else commonprefix([ids for _, _, ids in arcs])
            )
            key = tuple(
                (byte, target, ids[len(prefix) :]) for byte, target, ids in arcs
            )
            pending_states[-1].append(
                (
                    prev_word[len(pending_states) - 1],
                    state_ids.setdefault(key, len(state_ids)),
                    prefix,
                )
            )

    for word, ids in sorted(
        ((word + _END).encode(), tuple(ids)) for word, ids in entries.items()
    ):
        minimize_suffix(len(commonprefix([prev_word, word])))
        pending_states += [[] for _ in range(len(word) - len(pending_states))]
        pending_states[-1].append((word[-1], _FINAL, ids))
        prev_word = word
    minimize_suffix(0)

    indexed_states = enumerate([*state_ids, pending_states[0]])
    rows = [
        (state << 8 | byte, target, ids)
        for state, arcs in indexed_states
        for byte, target, ids in arcs
    ]
    sink = pa.BufferOutputStream()
    with pa.ipc.new_file(sink, _ARC_SCHEMA) as writer:
        writer.write_batch(
            pa.RecordBatch.from_struct_array(pa.array(rows, pa.struct(_ARC_SCHEMA)))
        )
    return sink.getvalue().to_pybytes()


class Lexicon:
    """A memory-mapped lexicon file."""

    def __init__(self, path: str):
        arcs = pa.ipc.open_file(pa.memory_map(path)).get_batch(0)
        self.keys = arcs["key"].to_numpy()
        self._targets = arcs["target"].to_numpy()
        self._ids = arcs["ids"]
        self._start = self.keys[-1] >> 8 if len(arcs) else np.int64(_FINAL)

    def look_up(self, words: pa.Array) -> tuple[np.ndarray, pa.ListArray]:
        """Return a mask of the known words and their token ids. All words advance one byte per iteration."""
        terminated = pc.binary_join_element_wise(words, _END, "")
        data = np.frombuffer(concat_strings(terminated).encode(), np.uint8)
        lengths = pc.binary_length(terminated).to_numpy()
        offsets = lengths_to_offsets(lengths)
        arc_indices = np.full(len(data), -1, np.int32)
        positions, states = offsets[:-1], self._start
        while len(positions):
            arc_indices[positions] = arcs = find_sorted(
                self.keys, states << 8 | data[positions]
            )
            is_active = (arcs >= 0) & (data[positions] != ord(_END))
            positions = positions[is_active] + 1
            states = self._targets[arcs[is_active]]
        is_known = arc_indices[offsets[1:] - 1] >= 0
        emitted_ids = self._ids.take(arc_indices[np.repeat(is_known, lengths)])
        return is_known, joined(emitted_ids, lengths_to_offsets(lengths[is_known]))
