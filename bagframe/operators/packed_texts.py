"""Dictionary-encode and bit-pack low-cardinality string columns into one long to cut shuffle and sort costs."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame

from bagframe.operators.counts import value_counts
from bagframe.operators.ordering import top_k_per_group

# Columns with more distinct values than this are not encoded.
MAX_DICTIONARY_SIZE = 255

# Usable bits in a long, excluding the sign bit.
BITS_PER_WORD = 63


@dataclass(frozen=True)
class PackedTexts:
    """The bit offset and value dictionary of each packed column. Codes start at 1, and 0 represents null."""

    columns: Mapping[str, tuple[int, Sequence[bytes]]]

    @classmethod
    def of(cls, df: DataFrame) -> "PackedTexts":
        """Build dictionaries for as many string columns as fit in a long, lowest cardinality first."""
        dictionaries = {name: [] for name, dtype in df.dtypes if dtype == "string"}
        if dictionaries:
            counts_df = value_counts(df, list(dictionaries), "binary").filter(
                "value is not null"
            )
            for row in (
                top_k_per_group(
                    counts_df, ["feature"], ["value"], MAX_DICTIONARY_SIZE + 1
                )
                .sort(-counts_df.n_rows)
                .collect()
            ):
                dictionaries[row.feature].append(row.value)
        columns, bits_used = {}, 0
        for name, values in sorted(dictionaries.items(), key=lambda item: len(item[1])):
            if (
                0 < len(values) <= MAX_DICTIONARY_SIZE
                and bits_used + len(values).bit_length() <= BITS_PER_WORD
            ):
                columns[name] = bits_used, values
                bits_used += len(values).bit_length()
        return cls(columns)

    def packed(self) -> str:
        """Return the SQL expression that packs a row's dictionary codes into a long."""
        shifted_codes = [
            f"shiftleft(coalesce(array_position({self._listed(name)}, `{name}`), 0), {bit_offset})"
            for name, (bit_offset, _) in self.columns.items()
        ]
        return " + ".join(["0L", *shifted_codes])

    def unpacked(self, name: str, packed_expr: str) -> str:
        """Return the SQL expression that decodes column ``name`` from a packed long."""
        bit_offset, values = self.columns[name]
        return f"get({self._listed(name)}, int(shiftright({packed_expr}, {bit_offset}) % {2 ** len(values).bit_length()}) - 1)"

    def _listed(self, name: str) -> str:
        literals = (f"string(X'{value.hex()}')" for value in self.columns[name][1])
        return f"array({', '.join(literals)})"
