"""Bottom-k document fingerprints.

A fingerprint holds the ``size`` least hashes of a text's word shingles, in
ascending order. Fingerprints of parts merge into that of the union, and two of
them estimate how alike their texts are, how much of one the other contains and
how many distinct shingles there are. All but the hashing are column expressions.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from linkharvest.llm.words import SHINGLE_BITS, prepare, shingle_keys, slices

SIZE = 64
_TOP = 1 << SHINGLE_BITS


def fingerprint(spark: SparkSession, text: Column | str, shingle: int = 5, size: int = SIZE) -> Column:
    """The fingerprint (array<long>) of a text column; texts that are null or have no words get an empty one."""
    prepare(spark)

    @F.arrow_udf("array<long>")
    def least(texts: pa.Array) -> pa.Array:
        values, counts = [np.zeros(0, np.int64)], [np.zeros(1, np.int64)]
        for part in slices([pa.record_batch([texts], ["text"])]):
            keys = shingle_keys(part.column("text"), shingle)
            ends = np.searchsorted(keys, np.arange(part.num_rows + 1, dtype=np.uint64) << np.uint64(SHINGLE_BITS))
            place = np.arange(len(keys)) - np.repeat(ends[:-1], np.diff(ends))
            values.append((keys[place < size] & np.uint64(_TOP - 1)).view(np.int64))
            counts.append(np.minimum(np.diff(ends), size))
        return pa.ListArray.from_arrays(pa.array(np.cumsum(np.concatenate(counts)).astype(np.int32)),
                                        pa.array(np.concatenate(values)))

    return least(text)


def merge(a: Column | str, b: Column | str, size: int = SIZE) -> Column:
    """The fingerprint of the union of both shingle sets."""
    return F.slice(F.array_sort(F.array_union(a, b)), 1, size)


def resemblance(a: Column | str, b: Column | str, size: int = SIZE) -> Column:
    """Estimated share of common shingles among all of both, 0 to 1; 1 if both are empty."""
    union = merge(a, b, size)
    both = F.size(F.array_intersect(F.array_intersect(a, b), union))
    return F.when(F.size(union) == 0, 1.0).otherwise(both / F.size(union))


def distinct_shingles(a: Column | str, size: int = SIZE) -> Column:
    """Estimated number of distinct shingles; exact below ``size``."""
    a = F.col(a) if isinstance(a, str) else a
    return F.when(F.size(a) < size, F.size(a).cast("double")).otherwise(
        F.lit(float(size - 1)) * _TOP / F.try_element_at(a, F.lit(size)))


def containment(a: Column | str, b: Column | str, size: int = SIZE) -> Column:
    """Estimated share of a's shingles that b has too, 0 to 1; 1 if a is empty."""
    share = resemblance(a, b, size) * distinct_shingles(merge(a, b, size), size) / distinct_shingles(a, size)
    a = F.col(a) if isinstance(a, str) else a
    return F.when(F.size(a) == 0, 1.0).otherwise(F.least(F.lit(1.0), share))


def as_text(a: Column | str) -> Column:
    """The fingerprint as a string: its hashes in hexadecimal digits, joined by commas."""
    return F.array_join(F.transform(a, F.hex), ",")
