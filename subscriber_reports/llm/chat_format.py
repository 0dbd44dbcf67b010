"""Chat records of any layout as marked-up training text.

Data sets keep conversations in different shapes: prompt and response,
instruction with input and output, or lists of messages under various names.
The nested field paths of a record are hashed to a fingerprint, and the
fingerprint selects a declarative mapping to canonical turns. Of JSON records,
only the paths that mappings use count, so ids and other data beside a
conversation do no harm. Everything is a DataFrame expression.

In the text, a turn is ``<|turn|>role<|text|>text<|end|>``. Inside roles and
texts the start of a mark, ``<|``, is written ``<\\|``, and each ``<\\|`` gets
one more backslash, so that marks cannot be forged and reading back gives
the texts unchanged.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

TURNS = "array<struct<role:string,text:string>>"


@dataclass(frozen=True)
class Fields:
    """One turn per role, its text taken from fields (several are joined by a blank line)."""

    turns: tuple[tuple[str, tuple[str, ...]], ...]

    def paths(self) -> list[str]:
        return [f for _, fields in self.turns for f in fields]

    def shape(self) -> str:
        return "OBJECT<" + ", ".join(sorted(f for _, fields in self.turns for f in fields)) + ">"

    def read(self, get) -> Column:
        return F.array(*[
            F.struct(F.lit(role).alias("role"), F.array_join(F.filter(
                F.array(*[get(f, "string") for f in fields]), lambda t: t != ""), "\n\n").alias("text"))
            for role, fields in self.turns])


@dataclass(frozen=True)
class Messages:
    """One turn per element of a list; ``roles`` renames roles."""

    items: str
    role: str
    text: str
    roles: dict[str, str] = field(default_factory=dict)

    def paths(self) -> list[str]:
        return [self.items, f"{self.items}.{self.role}", f"{self.items}.{self.text}"]

    def shape(self) -> str:
        return f"OBJECT<{self.items}: ARRAY<OBJECT<{', '.join(sorted((self.role, self.text)))}>>>"

    def read(self, get) -> Column:
        def turn(message: Column) -> Column:
            role = message[self.role]
            for name, renamed in self.roles.items():
                role = F.when(message[self.role] == name, renamed).otherwise(role)
            return F.struct(F.coalesce(role, F.lit("")).alias("role"),
                            F.coalesce(message[self.text], F.lit("")).alias("text"))
        return F.transform(get(self.items, f"array<struct<`{self.role}`:string,`{self.text}`:string>>"), turn)


_CHAT_ROLES = {"human": "user", "gpt": "assistant", "bot": "assistant"}
LAYOUTS = (
    Fields((("user", ("prompt",)), ("assistant", ("response",)))),
    Fields((("user", ("prompt",)), ("assistant", ("completion",)))),
    Fields((("user", ("question",)), ("assistant", ("answer",)))),
    Fields((("user", ("instruction",)), ("assistant", ("output",)))),
    Fields((("user", ("instruction", "input")), ("assistant", ("output",)))),
    Fields((("system", ("system",)), ("user", ("prompt",)), ("assistant", ("response",)))),
    Messages("messages", "role", "content"),
    Messages("conversations", "from", "value", _CHAT_ROLES),
    Messages("conversation", "role", "text"),
)

def _shape_of_type(kind: T.DataType) -> str:
    if isinstance(kind, T.StructType):
        fields = sorted(kind.fields, key=lambda f: f.name)
        return "OBJECT<" + ", ".join(f.name + (f": {s}" if (s := _shape_of_type(f.dataType)) else "") for f in fields) + ">"
    return f"ARRAY<{_shape_of_type(kind.elementType)}>" if isinstance(kind, T.ArrayType) else ""


def turns_of_columns(records: DataFrame, *columns: str) -> Column:
    """Canonical turns of records whose layout is the given columns of ``records`` (one layout per table)."""
    chosen = records.select(*columns)
    shape = _shape_of_type(chosen.schema)
    known = chosen.sparkSession.range(1).select(
        F.xxhash64(F.lit(shape)), *[F.xxhash64(F.lit(layout.shape())) for layout in LAYOUTS]).first()
    if known[0] not in known[1:]:
        raise ValueError(f"no mapping for records of the shape {shape}")
    return LAYOUTS[known[1:].index(known[0])].read(lambda name, kind: F.col(f"`{name}`").cast(kind))


def _paths_of_json(record: Column, value: Column) -> Column:
    """Names of a record's fields, and ``list.field`` for those of the messages in its lists.

    An empty list has every field that its mapping asks for.
    """
    found = [F.coalesce(F.json_object_keys(record), F.array().cast("array<string>"))]
    for layout in LAYOUTS:
        if isinstance(layout, Messages):
            items = F.schema_of_variant(F.try_variant_get(value, f"$.{layout.items}", "variant"))
            for name in (layout.role, layout.text):
                has = (items == "ARRAY<VOID>") | items.rlike(rf"^ARRAY<OBJECT<(?:.*, )?`?{name}`?: ")
                found.append(F.when(has, F.array(F.lit(f"{layout.items}.{name}"))).otherwise(F.array().cast("array<string>")))
    return F.concat(*found)


def turns_of_json(record: Column) -> Column:
    """Canonical turns of JSON records, each in a layout of its own.

    Of several mappings whose fields a record has, the one with most fields
    counts. NULL for a record that is no JSON or has the fields of no mapping.
    """
    value = F.try_parse_json(record)
    paths, turns = _paths_of_json(record, value), F.lit(None).cast(TURNS)
    for layout in sorted(LAYOUTS, key=lambda known: len(known.paths())):
        wanted = F.array(*map(F.lit, layout.paths()))
        fingerprint = F.xxhash64(F.array_join(F.array_intersect(wanted, paths), ","))
        read = layout.read(lambda name, kind: F.try_variant_get(value, f"$.{name}", kind))
        turns = F.when(value.isNotNull() & (fingerprint == F.xxhash64(F.lit(",".join(layout.paths())))), read).otherwise(turns)
    return turns


def escaped(text: Column) -> Column:
    return F.regexp_replace(text, r"<(\\*)\|", r"<$1\\|")


def unescaped(text: Column) -> Column:
    return F.regexp_replace(text, r"<\\(\\*)\|", r"<$1|")


def format_chats(records: DataFrame, turns: Column, learn: str = "assistant") -> DataFrame:
    """Add ``formatted`` and ``loss_spans`` to ``records``.

    ``loss_spans`` are the ranges of characters (code points from 0) that a
    model is to learn: the texts of the role ``learn``, without marks. NULL
    roles and texts count as empty; NULL turns give NULL. Columns of these
    names in the input are replaced.
    """
    names = set(records.columns)
    pieces = next(name for k in range(len(names) + 1) if (name := f"_pieces{k}") not in names)

    def piece(turn: Column) -> Column:
        head = F.concat(F.lit("<|turn|>"), escaped(F.coalesce(turn["role"], F.lit(""))), F.lit("<|text|>"))
        return F.struct(F.coalesce(turn["role"].eqNullSafe(F.lit(learn)), F.lit(False)).alias("learnt"),
                        head.alias("head"), escaped(F.coalesce(turn["text"], F.lit(""))).alias("body"))

    def add(done: Column, part: Column) -> Column:
        start = done["at"] + F.length(part["head"])
        end = start + F.length(part["body"])
        span = F.struct(start.cast("long").alias("start"), end.cast("long").alias("end"))
        return F.struct((end + len("<|end|>\n")).cast("long").alias("at"),
                        F.when(part["learnt"], F.array_append(done["spans"], span)).otherwise(done["spans"]).alias("spans"))

    nothing = F.struct(F.lit(0).cast("long").alias("at"),
                       F.array().cast("array<struct<start:bigint,end:bigint>>").alias("spans"))
    text = F.array_join(F.transform(pieces, lambda p: F.concat(p["head"], p["body"], F.lit("<|end|>\n"))), "")
    return (records.withColumn(pieces, F.transform(turns, piece))
            .withColumns({"formatted": text, "loss_spans": F.aggregate(pieces, nothing, add)["spans"]})
            .drop(pieces))


def read_turns(formatted: Column) -> Column:
    """The turns of a formatted text, as they were before formatting."""
    pieces = F.filter(F.split(formatted, r"<\|turn\|>"), lambda p: p != "")

    def turn(piece: Column) -> Column:
        parts = F.split(piece, r"<\|(?:text|end)\|>")
        return F.struct(unescaped(parts[0]).alias("role"), unescaped(parts[1]).alias("text"))

    return F.transform(pieces, turn)


def learnt_text(formatted: Column, loss_spans: Column) -> Column:
    """All text under the loss mask, as it was before formatting, with nothing between."""
    return F.array_join(F.transform(loss_spans, lambda s: unescaped(F.substring(
        formatted, (s["start"] + 1).cast("int"), (s["end"] - s["start"]).cast("int")))), "")


def conversation_digests(records: DataFrame, *columns: str) -> DataFrame:
    """Format conversations of one layout, and digest what reads back from the texts.

    ``columns`` hold the conversation; their names and types are the layout
    whose fingerprint selects the mapping. Returns per row ``conv_id``, the
    number of turns, a digest of roles and texts, the length and digest of
    the text under the loss mask, and the length of the formatted text. An
    empty table gives no rows, and repeated rows give repeated results.
    """
    chats = format_chats(records, turns_of_columns(records, *columns)).select(
        "conv_id", "formatted", read_turns(F.col("formatted")).alias("turns"),
        learnt_text(F.col("formatted"), F.col("loss_spans")).alias("learnt"))
    lines = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return chats.select("conv_id", F.size("turns").cast("long").alias("n_turns"), F.sha2(lines, 256).alias("turns_sha256"),
                        F.length("learnt").cast("long").alias("loss_chars"), F.sha2("learnt", 256).alias("loss_sha256"),
                        F.length("formatted").cast("long").alias("formatted_chars"))
