"""Normalize chat records from multiple JSON layouts into canonical turns using schema fingerprints.

A record's fingerprint is the hash of the nested paths of its string values, such as ``messages[].role``. Paths that no
layout references are ignored, so metadata has no effect. Each layout declares the paths of its turns, which determine
the fingerprints it accepts. Only fingerprinting runs in Python; the mappings compile to Spark expressions.
"""

import hashlib
import json
from collections.abc import Iterable, Iterator, Mapping, Sequence
from dataclasses import dataclass, field
from itertools import chain, combinations

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickfolio.llm.corpus import null_to_empty

_UNLIMITED_STRING_OPTIONS = {"maxStringLen": str(2**31 - 1)}


@dataclass(frozen=True)
class Turn:
    """Maps the ``text`` field to one turn with a fixed ``role``. A non-empty ``addition`` follows a blank line."""

    role: str
    text: str
    addition: str | None = None
    optional: bool = False

    def paths(self) -> dict[str, bool]:
        """Map each source path to whether it is required."""
        return {self.text: not self.optional} | (
            {self.addition: False} if self.addition else {}
        )

    def turns(self, record: Column) -> Column:
        """Return a single-turn array, or an empty array if the text is missing."""
        text = _read(record, self.text, "string")
        additions = (
            [F.nullif(_read(record, self.addition, "string"), F.lit(""))]
            if self.addition
            else []
        )
        turn = _make_turn_struct(
            F.lit(self.role), F.concat_ws("\n\n", text, *additions)
        )
        return F.array_compact(F.array(F.when(text.isNotNull(), turn)))


@dataclass(frozen=True)
class TurnList:
    """Maps the messages at ``path``, each with a ``role`` and a ``text`` field, to turns. ``roles`` renames roles.

    If ``part`` is set, the text field is itself a list, and the ``part`` fields of its elements are concatenated. If
    ``mixed`` is also set, some messages in a record contain such a list and the others contain plain text.
    """

    path: str
    role: str
    text: str
    part: str | None = None
    roles: Mapping[str, str] = field(default_factory=dict)
    mixed: bool = False

    def paths(self) -> dict[str, bool]:
        """Map each source path to whether it is required."""
        text_path = f"{self.text}[].{self.part}" if self.part else self.text
        subpaths = (
            (self.role, text_path, self.text) if self.mixed else (self.role, text_path)
        )
        return {f"{self.path}[].{subpath}": True for subpath in subpaths}

    def turns(self, record: Column) -> Column:
        """Return an array with one turn per message."""

        def message_to_turn(message: Column) -> Column:
            role_cases = (
                F.when(message[self.role] == source, target)
                for source, target in self.roles.items()
            )
            return _make_turn_struct(
                F.coalesce(*role_cases, message[self.role]),
                extract_text(message[self.text]),
            )

        def extract_text(content: Column) -> Column:
            if self.mixed:
                parts = F.try_variant_get(content, "$", parts_type)
                return F.coalesce(
                    F.array_join(parts[self.part], ""), content.cast("string")
                )
            return F.array_join(content[self.part], "") if self.part else content

        parts_type = f"array<struct<`{self.part}`: string>>"
        text_type = "variant" if self.mixed else parts_type if self.part else "string"
        message_type = f"struct<`{self.role}`: string, `{self.text}`: {text_type}>"
        return F.transform(
            _read(record, self.path, f"array<{message_type}>"), message_to_turn
        )


Layout = Sequence[Turn | TurnList]

_SYSTEM = Turn("system", "system", optional=True)

LAYOUTS: Mapping[str, Layout] = {
    "messages": (_SYSTEM, TurnList("messages", "role", "content")),
    "message_parts": (_SYSTEM, TurnList("messages", "role", "content", part="text")),
    "mixed_messages": (
        _SYSTEM,
        TurnList("messages", "role", "content", part="text", mixed=True),
    ),
    "speakers": (
        _SYSTEM,
        TurnList(
            "conversations",
            "from",
            "value",
            roles={"human": "user", "gpt": "assistant"},
        ),
    ),
    "instruction": (
        _SYSTEM,
        Turn("user", "instruction", addition="input"),
        Turn("assistant", "output"),
    ),
    "prompt_completion": (
        _SYSTEM,
        Turn("user", "prompt"),
        Turn("assistant", "completion"),
    ),
    "prompt_response": (_SYSTEM, Turn("user", "prompt"), Turn("assistant", "response")),
    "question_answer": (
        _SYSTEM,
        Turn("user", "question.text"),
        Turn("assistant", "answer.text"),
    ),
}


def normalize_turns(
    records: DataFrame, layouts: Mapping[str, Layout] = LAYOUTS
) -> DataFrame:
    """Return ``conv_id``, ``position``, ``fingerprint``, ``layout`` and ``turns`` for each JSON ``record``.

    A conversation consists of one or more records, ordered by ``position``. Each turn has a ``role`` and a ``text``,
    which default to empty strings. Records that are null, are invalid JSON or match no layout are kept with a null
    layout and null turns, so they can be counted by fingerprint. Duplicate rows are preserved.
    """
    layout_lookup = _map_fingerprints_to_layouts(layouts)
    known_paths = frozenset(
        path
        for layout in layouts.values()
        for mapping in layout
        for path in mapping.paths()
    )

    @F.arrow_udf("string")
    def fingerprint_udf(json_records: pa.Array) -> pa.Array:
        paths = (
            known_paths.intersection(_extract_record_paths(record))
            for record in json_records.to_pylist()
        )
        return pa.array(map(_compute_fingerprint, paths), pa.string())

    layout = F.map_from_arrays(
        F.lit(list(layout_lookup)), F.lit(list(layout_lookup.values()))
    )[F.col("fingerprint")]
    layout_cases = (
        F.when(
            F.col("layout") == name,
            F.concat(*(mapping.turns(F.col("record")) for mapping in mappings)),
        )
        for name, mappings in layouts.items()
    )
    return (
        records.select(
            "conv_id",
            "position",
            "record",
            fingerprint_udf("record").alias("fingerprint"),
        )
        .withColumn("layout", layout)
        .select(
            "conv_id",
            "position",
            "fingerprint",
            "layout",
            F.coalesce(*layout_cases).alias("turns"),
        )
    )


def _map_fingerprints_to_layouts(layouts: Mapping[str, Layout]) -> dict[str, str]:
    """Map fingerprints to layout names. A layout accepts its required paths plus any subset of its optional paths."""
    layout_lookup = {}
    for name, mappings in layouts.items():
        paths = dict(
            chain.from_iterable(mapping.paths().items() for mapping in mappings)
        )
        optional = [path for path, required in paths.items() if not required]
        for omitted in chain.from_iterable(
            combinations(optional, size) for size in range(len(optional) + 1)
        ):
            if (
                existing_name := layout_lookup.setdefault(
                    _compute_fingerprint(paths.keys() - omitted), name
                )
            ) != name:
                raise ValueError(
                    f"the layouts {existing_name} and {name} accept the same fields"
                )
    return layout_lookup


def _compute_fingerprint(paths: Iterable[str]) -> str:
    return hashlib.blake2b("\n".join(sorted(paths)).encode(), digest_size=8).hexdigest()


def _extract_record_paths(record: str | None) -> set[str]:
    try:
        return set(_iter_text_paths(json.loads(record or ""), ""))
    except (ValueError, RecursionError):
        return set()


def _iter_text_paths(value: object, path: str) -> Iterator[str]:
    if isinstance(value, str):
        yield path
    elif isinstance(value, list):
        for child in value:
            yield from _iter_text_paths(child, f"{path}[]")
    elif isinstance(value, dict):
        for key, child in value.items():
            # Skip keys containing path delimiters so they cannot be mistaken for nested paths.
            if not set(key) & set(".[]"):
                yield from _iter_text_paths(child, f"{path}.{key}" if path else key)


def _read(record: Column, path: str, data_type: str) -> Column:
    """Extract the value at a dotted path from a JSON record."""
    field_names = path.split(".")
    for name in reversed(field_names):
        data_type = f"struct<`{name}`: {data_type}>"
    value = F.from_json(record, data_type, _UNLIMITED_STRING_OPTIONS)
    for name in field_names:
        value = value[name]
    return value


def _make_turn_struct(role: Column, text: Column) -> Column:
    return F.struct(
        null_to_empty(role).alias("role"), null_to_empty(text).alias("text")
    )
