"""Shuffle large volumes of small integer records by packing them into one row (a parcel) per task and address.

One row per token would be several times the size of the corpus. In a parcel, a value below `UINT16_MAX` takes two
bytes and any other value takes ten, before compression.

Parcels would shrink to single records if a task wrote to too many addresses. Each task therefore writes to at most
`_FAN_OUT` destinations, each covering a span of addresses, and intermediate shuffle stages repack the records into
narrower spans. Two intermediate stages are enough for a billion addresses.
"""

import functools
import itertools
import struct
from collections.abc import Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playlake.llm import arrays
from playlake.operators.sizing import get_shuffle_partitions

PARCEL_SCHEMA = "label string, address long, records binary"
UINT16_MAX = 0xFFFF
# Label of the parcels produced by `pack_arrays`.
ARRAYS_LABEL = "arrays"
# Records header: (column count, record count, overflow count). Array header: (index, length, bytes per element).
_HEADER_FORMAT = "<3q"
_FAN_OUT = 1024


def initial_span(n_addresses: int) -> int:
    """Return how many of the `n_addresses` share a parcel in the first shuffle stage."""
    return next(
        span
        for n in itertools.count()
        if (span := _FAN_OUT**n) * _FAN_OUT >= n_addresses
    )


def pack(
    label: str, addresses: np.ndarray, columns: Sequence[np.ndarray], span: int = 1
) -> pa.RecordBatch:
    """Pack one parcel per `span` of zero-based addresses. Record `i` is element `i` of each integer column."""
    if span > 1:
        addresses, columns = addresses // span, [*columns, addresses % span]
    groups = arrays.group_indices_by_value(addresses)
    codec = pa.Codec("zstd", 1)
    records = np.array([column.astype(np.uint64, copy=False) for column in columns])
    return pa.record_batch(
        {
            "label": pa.array([label] * len(groups), pa.string()),
            "address": addresses[[rows[0] for rows in groups]].astype(np.int64),
            "records": pa.array(
                [
                    _serialize_records(records.take(rows, axis=1), codec)
                    for rows in groups
                ],
                pa.binary(),
            ),
        }
    )


def _serialize_records(records: np.ndarray, codec: pa.Codec) -> bytes:
    clipped = np.minimum(records, UINT16_MAX).astype("<u2")
    overflow = records[clipped == UINT16_MAX].astype("<u8", copy=False)
    return struct.pack(_HEADER_FORMAT, *records.shape, len(overflow)) + codec.compress(
        clipped.tobytes() + overflow.tobytes(), True
    )


def _deserialize_records(parcel: bytes, codec: pa.Codec) -> np.ndarray:
    n_columns, n_records, n_overflow = struct.unpack_from(_HEADER_FORMAT, parcel)
    n_values = n_columns * n_records
    data = codec.decompress(
        parcel[struct.calcsize(_HEADER_FORMAT) :], 2 * n_values + 8 * n_overflow, True
    )
    values = np.frombuffer(data, "<u2", n_values).astype(np.uint64)
    values[values == UINT16_MAX] = np.frombuffer(data, "<u8", n_overflow, 2 * n_values)
    return values.reshape(n_columns, n_records)


def pack_arrays(address: int, values: Sequence[np.ndarray]) -> pa.RecordBatch:
    """Pack each array of non-negative integers into its own parcel. The arrays may differ in length."""
    codec, records = pa.Codec("zstd", 1), []
    for index, array in enumerate(values):
        width = np.min_scalar_type(array.max(initial=0)).itemsize
        # Split into byte planes: high bytes compress much better when separated from low bytes.
        planes = array.astype(f"<u{width}").view(np.uint8).reshape(-1, width).T
        frames = (codec.compress(np.ascontiguousarray(plane), True) for plane in planes)
        records.append(
            b"".join([struct.pack(_HEADER_FORMAT, index, len(array), width), *frames])
        )
    return pa.record_batch(
        {
            "label": [ARRAYS_LABEL] * len(records),
            "address": [address] * len(records),
            "records": records,
        }
    )


def _deserialize_array(parcel: bytes, codec: pa.Codec) -> tuple[int, np.ndarray]:
    index, length, width = struct.unpack_from(_HEADER_FORMAT, parcel)
    planes = np.frombuffer(
        codec.decompress(
            parcel[struct.calcsize(_HEADER_FORMAT) :], length * width, True
        ),
        np.uint8,
    )
    return index, np.stack(planes.reshape(width, length), axis=1).ravel().view(
        f"<u{width}"
    ).astype(np.int64)


def delivered(
    tables: Sequence[DataFrame],
    span: int,
    n_addresses: int,
    direct: Sequence[DataFrame] = (),
) -> DataFrame:
    """Shuffle and sort parcels so that the records for each of `n_addresses` consecutive addresses are contiguous.

    Parcels in `tables` must have been packed with the given `span`. Parcels in `direct` already have their final address.
    """
    parcels = functools.reduce(DataFrame.union, tables)
    n_partitions = get_shuffle_partitions(tables[0])
    while span > 1:
        # Any task can repack any parcel, so salt each span into as many buckets as it has addresses.
        salt = F.pmod(F.xxhash64("records"), F.lit(span))
        parcels = parcels.repartition(
            n_partitions, "address", salt
        ).sortWithinPartitions("address")
        parcels = parcels.mapInArrow(
            functools.partial(_repack_parcels, span=span), PARCEL_SCHEMA
        )
        span = span // _FAN_OUT
    parcels = functools.reduce(DataFrame.union, direct, parcels)
    n_partitions = min(n_partitions, n_addresses)
    return parcels.repartitionById(
        n_partitions, (F.col("address") % n_partitions).cast("int")
    ).sortWithinPartitions("address")


def _repack_parcels(
    batches: Iterable[pa.RecordBatch], span: int
) -> Iterator[pa.RecordBatch]:
    for chunk in arrays.pieces(batches, "records"):
        for address, records_by_label in unpack_by_address([chunk]):
            for label, (*columns, offsets) in records_by_label.items():
                yield pack(label, address * span + offsets, columns, span // _FAN_OUT)


def unpack_by_address(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple[int, dict]]:
    """Yield each address in the output of `delivered`, with its records grouped by label.

    Each label maps to an unsigned matrix with one row per packed column, except `ARRAYS_LABEL`, which maps to the
    original list of arrays with signed elements.
    """
    codec = pa.Codec("zstd")
    rows = (
        row for chunk in arrays.pieces(batches, "records") for row in chunk.to_pylist()
    )
    for address, group in itertools.groupby(rows, lambda row: row["address"]):
        parts = {}
        for row in group:
            deserialize = (
                _deserialize_array
                if row["label"] == ARRAYS_LABEL
                else _deserialize_records
            )
            parts.setdefault(row["label"], []).append(
                deserialize(row["records"], codec)
            )
        yield address, {
            label: _concat_parts(label, parts.pop(label)) for label in list(parts)
        }


def _concat_parts(label: str, parts: list) -> np.ndarray | list[np.ndarray]:
    if label == ARRAYS_LABEL:
        return [array for _, array in sorted(parts, key=lambda part: part[0])]
    return np.concatenate(parts, axis=1)


def unpack_to_rows(parcels: DataFrame, names: Sequence[str]) -> DataFrame:
    """Unpack parcels into one row per record, with a long column for each of `names`."""

    def unpack(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = pa.Codec("zstd")
        for parcel in (
            parcel for batch in batches for parcel in batch["records"].to_pylist()
        ):
            yield pa.record_batch(
                dict(zip(names, _deserialize_records(parcel, codec).view(np.int64)))
            )

    return parcels.select("records").mapInArrow(
        unpack, ", ".join(f"{name} long" for name in names)
    )
