"""Precomputed index of a bucket's tokens for the Chinese restaurant process sampler.

The index records the restaurants (contexts), their dishes (context-word pairs) and the parent links between them.
Building it takes several sorts and costs more than sampling, so it is built once and stored as small integers, without
the words and contexts themselves.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from playlake.llm import arrays
from playlake.llm.contexts import ContextLayout, context_keys
from playlake.llm.parcels import ARRAYS_LABEL, pack, pack_arrays
from playlake.llm.restaurants import DishIndex, build_dish_index

# Per-document bit flags.
LEARNED, NO_ID = 1, 2
SLOTS = "slots"
# Approximate tokens per part when sampling a bucket, chosen so that each part's arrays fit in the CPU cache.
_TOKENS_AT_ONCE = 1 << 16


@dataclass(frozen=True)
class Bucket:
    """Sampler index for one bucket. A *slot* is a dish in a shared restaurant that some of its tokens back off to.

    - Per slot: `words` is the word, `shared` the shared restaurant and `n_learned` the number of training tokens.
    - Per run of tokens from one document: `ids`, `flags` and `n_tokens`.
    - Per token: `part` is the part it belongs to. A restaurant is never split across parts.
    - Per part: `menus` is the dish index of its restaurants, and `slots` lists their external parent dishes.
    """

    words: np.ndarray
    shared: np.ndarray
    n_learned: np.ndarray
    ids: np.ndarray
    flags: np.ndarray
    n_tokens: np.ndarray
    part: np.ndarray
    slots: list[np.ndarray]
    menus: list[DishIndex]

    @classmethod
    def of(cls, tokens: np.ndarray, layout: ContextLayout) -> "Bucket":
        """Build a bucket from a matrix whose rows hold the tokens' ids, flags and words, then the preceding words."""
        ids, flags, words, *history = tokens
        keys = context_keys(history, len(words))
        word_hashes = arrays.mix64(words)
        shared = layout.longest_shared(keys)
        first_indices, slot_ids = arrays.factorise(layout.keys[shared] ^ word_hashes)
        part = layout.shortest_own(keys, shared, words) % np.uint64(
            math.ceil(len(words) / _TOKENS_AT_ONCE)
        )
        start_depths = (layout.depths + 1).astype(np.min_scalar_type(len(keys)))[shared]
        slots = []
        dish_indexes = []
        for indices in arrays.group_indices_by_value(part):
            part_slots, parent_codes = _factorize_bounded(
                slot_ids[indices], len(first_indices)
            )
            contexts = [depth_keys[indices] for depth_keys in keys]
            slots.append(part_slots)
            dish_indexes.append(
                build_dish_index(
                    contexts,
                    word_hashes[indices],
                    start_depths[indices],
                    len(history),
                    parent_codes,
                )[0]
            )
        starts = arrays.run_starts(ids, flags)
        slot_fields = (
            words[first_indices],
            shared[first_indices],
            np.bincount(slot_ids, flags & LEARNED > 0),
        )
        return cls(
            *slot_fields,
            ids[starts],
            flags[starts],
            np.diff(starts, append=len(ids)),
            part,
            slots,
            dish_indexes
        )

    def parts(self) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray, DishIndex]]:
        """Yield the token indices, training mask, slots and dish index of each part."""
        is_training = np.repeat(self.flags & LEARNED > 0, self.n_tokens)
        for indices, slots, dish_index in zip(
            arrays.group_indices_by_value(self.part), self.slots, self.menus
        ):
            yield indices, is_training[indices], slots, dish_index

    def packed_slots(self, bucket_id: int, customers: np.ndarray) -> pa.RecordBatch:
        """Serialize the per-slot fields in slot order, together with each slot's count of `customers`."""
        return pack(
            SLOTS,
            np.full(len(self.words), bucket_id),
            [self.words, self.shared, self.n_learned, customers],
        )

    def packed_tokens(self, bucket_id: int) -> pa.RecordBatch:
        """Serialize the fields not covered by `packed_slots`. Mostly ascending arrays are delta-encoded."""
        values = [
            np.diff(self.ids, prepend=np.uint64(0)),
            self.flags,
            self.n_tokens,
            self.part,
        ]
        for slots, dish_index in zip(self.slots, self.menus):
            values += [
                np.diff(slots, prepend=0),
                dish_index.dish,
                *dish_index.parents,
                *dish_index.sizes,
            ]
        return pack_arrays(bucket_id, values)

    @classmethod
    def unpacked(cls, payloads: dict, order: int) -> "Bucket":
        """Rebuild a bucket from its decoded `packed_slots` and `packed_tokens`, for a model of the given `order`."""
        (words, shared, n_learned, _), (id_deltas, flags, n_tokens, part, *rest) = (
            payloads[SLOTS],
            payloads[ARRAYS_LABEL],
        )
        by_part = [
            rest[offset : offset + 2 + 2 * order]
            for offset in range(0, len(rest), 2 + 2 * order)
        ]
        slots = [np.cumsum(deltas) for deltas, *_ in by_part]
        dish_indexes = [
            DishIndex(dish, levels[:order], levels[order:])
            for _, dish, *levels in by_part
        ]
        slot_fields = words, shared.view(np.int64), n_learned.view(np.int64)
        return cls(
            *slot_fields,
            np.cumsum(id_deltas.view(np.uint64)),
            flags,
            n_tokens,
            part,
            slots,
            dish_indexes
        )


def _factorize_bounded(values: np.ndarray, limit: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted distinct values and each element's index among them. Values must be below `limit`."""
    seen = np.zeros(limit, bool)
    codes = np.empty(limit, np.int64)
    seen[values] = True
    distinct = np.flatnonzero(seen)
    codes[distinct] = np.arange(len(distinct))
    return distinct, codes[values]
