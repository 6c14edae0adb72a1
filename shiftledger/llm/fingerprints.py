"""Document fingerprints from prefix polynomial hashes (Karp and Rabin, 1987).

The hash of a text is the sum of ``(code point + 1) * base ** position``, modulo two primes. Given
the prefix sums, any span's hash takes one subtraction, so two spans can be compared in constant
time and their longest common extension found by binary search. A fingerprint stores the hash of
the full text plus prefix and suffix hashes at geometrically spaced checkpoint lengths, so two
fingerprints can be binary-searched from both ends without the original texts. The hashes are not
cryptographic: they resist accidental collisions, not adversarial ones.
"""

from bisect import bisect_left
from collections.abc import Iterable, Iterator, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shiftledger.llm.batches import split_batches
from shiftledger.llm.tables import whole_text

# Two primes just below 2**31, and an arbitrary base for each.
MODULI = (2_147_483_647, 2_147_483_629)
BASES = (1_103_515_245, 1_664_525_123)

# Prefix and suffix lengths whose hashes are stored in a fingerprint: four per doubling.
_CHECKPOINT_LENGTHS = np.unique((2 ** (np.arange(4 * 31) / 4)).astype(np.int64))
_CHECKPOINT_DIGITS = 8


class PrefixHashes:
    """The prefix hash arrays of one text. Positions are zero-based code point offsets."""

    def __init__(self, prefixes: np.ndarray, powers: np.ndarray):
        self._prefixes, self._powers = prefixes, powers

    def __len__(self) -> int:
        return self._prefixes.shape[1] - 1

    def spans_equal(
        self, start: int, other: "PrefixHashes", other_start: int, length: int
    ) -> bool:
        """Return whether the ``length``-code-point spans at these offsets are in bounds and equal."""
        if min(start, other_start, length) < 0:
            return False
        if start + length > len(self) or other_start + length > len(other):
            return False
        for row, modulus in enumerate(MODULI):
            # Each span's sum is scaled by base ** its start; cross-multiply to align the exponents.
            span_hash = self._span_sum(row, start, length) * other._powers.item(
                row, other_start
            )
            other_hash = other._span_sum(row, other_start, length) * self._powers.item(
                row, start
            )
            if (span_hash - other_hash) % modulus:
                return False
        return True

    def common_extension(
        self, start: int, other: "PrefixHashes", other_start: int
    ) -> int:
        """Return the length, in code points, of the longest common extension from these offsets."""
        lengths = range(1, min(len(self) - start, len(other) - other_start) + 1)
        return bisect_left(
            lengths,
            True,
            key=lambda n: not self.spans_equal(start, other, other_start, n),
        )

    def fingerprint(self) -> str:
        """Return ``length:whole:prefixes:suffixes``, where the last three are hex-encoded hashes."""
        length = len(self)
        sums = self._prefixes[0]
        modulus = MODULI[0]
        checkpoints = _CHECKPOINT_LENGTHS[_CHECKPOINT_LENGTHS <= length]
        # Count positions from the end so that a suffix's hash is independent of the preceding text.
        inverse_power = pow(BASES[0], -length, modulus)
        suffixes = (
            (sums.item(-1) - sums[length - checkpoints].astype(np.int64))
            * inverse_power
            % modulus
        )
        parts = (self._prefixes[:, -1], sums[checkpoints], suffixes)
        return ":".join(
            [str(length), *(part.astype(">u4").tobytes().hex() for part in parts)]
        )

    def _span_sum(self, row: int, start: int, length: int) -> int:
        return self._prefixes.item(row, start + length) - self._prefixes.item(
            row, start
        )


class RollingHasher:
    """Builds prefix hash arrays, caching the powers of the bases across calls."""

    def __init__(self):
        self._powers = np.ones((len(MODULI), 1), np.uint64)

    def __call__(self, text: str) -> PrefixHashes:
        while (n_cached := self._powers.shape[1]) <= len(text):
            multipliers = [
                [pow(base, n_cached, modulus)] for base, modulus in zip(BASES, MODULI)
            ]
            new_powers = (
                self._powers * np.uint64(multipliers) % np.uint64(MODULI)[:, None]
            )
            self._powers = np.hstack([self._powers, new_powers])

        code_points = np.frombuffer(text.encode("utf-32-le"), np.uint32) + np.uint64(1)
        prefixes = np.zeros((len(MODULI), len(text) + 1), np.uint32)
        for row, modulus in enumerate(MODULI):
            terms = _reduce_mod(code_points * self._powers[row, : len(text)], modulus)
            prefixes[row, 1:] = _reduce_mod(terms.cumsum(), modulus)
        return PrefixHashes(prefixes, self._powers)


def fingerprint_similarity(fingerprint: str, other: str) -> float:
    """Estimate the fraction of the longer text covered by a common prefix and suffix.

    Returns 1 only for equal texts. Checkpoints underestimate a long match by at most one sixth.
    """
    if fingerprint == other:
        return 1.0
    (length, _, *hashes), (other_length, _, *other_hashes) = fingerprint.split(
        ":"
    ), other.split(":")
    shorter, longer = sorted([int(length), int(other_length)])
    return (
        min(sum(map(_longest_matching_checkpoint, hashes, other_hashes)), shorter)
        / longer
    )


def fingerprint_documents(
    docs: DataFrame, against: Sequence[str] = (), keep: Sequence[str] = ("doc_id",)
) -> DataFrame:
    """Return the ``keep`` columns plus each text's ``n_chars`` and ``fingerprint``.

    Each text column named in ``against`` becomes a struct of its own ``fingerprint``, the
    fingerprint similarity (``likeness``) and the exact ``common_prefix`` length of the two texts.
    Null texts are treated as empty, long texts are hashed in full, and duplicate rows are
    preserved. An output column replaces any ``keep`` column of the same name.
    """
    output_columns = {"n_chars", "fingerprint", *against}
    texts = docs.select(
        F.struct(*keep).alias("kept"),
        whole_text().alias("text"),
        F.array(*map(whole_text, against)).cast("array<string>").alias("others"),
    )
    schema = texts.select(
        "kept",
        F.lit(None).cast("long").alias("n_chars"),
        F.lit(None).cast("string").alias("fingerprint"),
        F.lit(None)
        .cast(
            "array<struct<fingerprint: string, likeness: double, common_prefix: long>>"
        )
        .alias("others"),
    ).schema
    return texts.mapInArrow(
        partial(_fingerprint_batches, RollingHasher()), schema
    ).select(
        *(
            F.col("kept")[name].alias(name)
            for name in keep
            if name not in output_columns
        ),
        "n_chars",
        "fingerprint",
        *(F.col("others")[i].alias(name) for i, name in enumerate(against)),
    )


def longest_common_extensions(text: Column, other: Column, offsets: Column) -> Column:
    """Return the longest common extension for each ``(start, other_start)`` in an array.

    Two spans are equal if the extension from their starts is at least their length. The texts are
    hashed once regardless of the number of offsets. A null or out-of-bounds offset yields 0.
    """

    @F.arrow_udf("array<long>")
    def compute_extensions(
        texts: pa.Array, others: pa.Array, offset_pairs: pa.Array
    ) -> pa.Array:
        hasher, lengths = RollingHasher(), []
        for left, right, pairs in zip(texts, others, offset_pairs):
            left, right = hasher(left.as_py() or ""), hasher(right.as_py() or "")
            lengths.append(
                [left.common_extension(i, right, j) for i, j in pairs.as_py() or []]
            )
        return pa.array(lengths, pa.list_(pa.int64()))

    def to_pair(offset: Column) -> Column:
        return F.array(
            *(
                F.coalesce(offset[field], F.lit(-1))
                for field in ("start", "other_start")
            )
        )

    return compute_extensions(text, other, F.transform(offsets, to_pair))


def _longest_matching_checkpoint(ours: str, theirs: str) -> int:
    """Return the largest checkpoint length at which the hashes match, or 0 if none do."""
    offsets = range(0, min(len(ours), len(theirs)), _CHECKPOINT_DIGITS)
    n_matching = bisect_left(
        offsets,
        True,
        key=lambda i: ours[i : i + _CHECKPOINT_DIGITS]
        != theirs[i : i + _CHECKPOINT_DIGITS],
    )
    return int(_CHECKPOINT_LENGTHS[n_matching - 1]) if n_matching else 0


def _reduce_mod(values: np.ndarray, modulus: int) -> np.ndarray:
    # In NumPy, floor division by a constant is several times faster than the modulo operator.
    return values - values // modulus * modulus


def _fingerprint_batches(
    hasher: RollingHasher, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    comparison_type = pa.struct(
        [
            ("fingerprint", pa.string()),
            ("likeness", pa.float64()),
            ("common_prefix", pa.int64()),
        ]
    )
    for batch in split_batches(batches):
        lengths, fingerprints, comparisons = [], [], []
        for text, others in zip(batch["text"].to_pylist(), batch["others"].to_pylist()):
            hashes = hasher(text)
            lengths.append(len(hashes))
            fingerprints.append(hashes.fingerprint())
            comparisons.append([])
            for other_hashes in map(hasher, others):
                fingerprint = other_hashes.fingerprint()
                similarity = fingerprint_similarity(fingerprints[-1], fingerprint)
                comparisons[-1].append(
                    (
                        fingerprint,
                        similarity,
                        hashes.common_extension(0, other_hashes, 0),
                    )
                )
        yield pa.record_batch(
            {
                "kept": batch["kept"],
                "n_chars": lengths,
                "fingerprint": fingerprints,
                "others": pa.array(comparisons, pa.list_(comparison_type)),
            }
        )
