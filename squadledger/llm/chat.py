"""Formatting conversations of typed content parts for training, with built-in functions only.

A turn holds a list of parts: text, image, audio or document. A visitor flattens each into a piece
of the formatted string. Text is escaped, and an attachment becomes a numbered placeholder whose
reference and expanded token count are recorded beside the string::

    <|turn|>user<|content|>What is this? <|image:1|><|end|>
    <|turn|>assistant<|content|>A corner flag.<|end|>
"""

import re
from abc import ABC, abstractmethod
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, IntegerType, StringType

from squadledger.operators.joins import join_many_to_one
from squadledger.runtime.scratch import materialize

TURNS_PER_SEGMENT = 1_000

PART_FIELDS = {
    "type": StringType(),
    "text": StringType(),
    "uri": StringType(),
    "width": IntegerType(),
    "height": IntegerType(),
    "seconds": DoubleType(),
    "pages": IntegerType(),
}

_MARKER_START = "<|"
_TURN = "<|turn|>"
_CONTENT = "<|content|>"
_END = "<|end|>\n"


def content_part(kind: str, **fields: Column) -> Column:
    """A part of this kind, with null in those of the ``PART_FIELDS`` that are not given."""
    if unknown := fields.keys() - PART_FIELDS.keys():
        raise TypeError(f"a part has no field {sorted(unknown)}")
    given = {"type": F.lit(kind), **fields}
    return F.struct(
        *(
            given.get(name, F.lit(None)).cast(to).alias(name)
            for name, to in PART_FIELDS.items()
        )
    )


def estimate_tokens(text: Column) -> Column:
    """A count that needs no tokenizer: runs of letters and digits, and other visible characters."""
    return F.regexp_count(text, F.lit(r"[\p{L}\p{N}]+|\S"))


@dataclass(frozen=True)
class ChatTemplate:
    """What is trained on, what must not appear in content, and what each kind of part costs.

    Besides this template's markers, the ``reserved`` strings of other templates are escaped, since
    a tokenizer may know them as special tokens. An image takes a token per square patch. An
    attachment of unknown size takes ``default_tokens``.
    """

    trained_roles: tuple[str, ...] = ("assistant",)
    reserved: tuple[str, ...] = (
        "<s>",
        "</s>",
        "<<SYS>>",
        "<</SYS>>",
        "[INST]",
        "[/INST]",
    )
    text_tokens: Callable[[Column], Column] = estimate_tokens
    patch_pixels: int = 28
    tokens_per_second: float = 25.0
    tokens_per_page: int = 512
    default_tokens: int = 256

    def __post_init__(self):
        if any(not text or re.search(r"[&#;]|^\d", text) for text in self.reserved):
            raise ValueError("a reserved string cannot be empty or resemble an escape")

    def escape(self, text: Column) -> Column:
        """Write the first character of each control string as a reference such as ``&#60;``.

        A text that ends in the beginning of one is escaped too, as the next part may complete it.
        All other text stays as it is.
        """
        references = [_to_char_reference(first) for first in self._escaped_characters]
        controls = [*references, _MARKER_START, *self.reserved]
        for first in self._escaped_characters:
            tails = [control[1:] for control in controls if control[0] == first]
            cut_off = {
                re.escape(tail[:end]) + r"\z"
                for tail in tails
                for end in range(len(tail))
            }
            followers = "|".join([*map(re.escape, tails), *sorted(cut_off)])
            text = F.regexp_replace(
                text, f"{re.escape(first)}(?={followers})", _to_char_reference(first)
            )
        return text

    def unescape(self, text: Column) -> Column:
        """Undo :meth:`escape`."""
        for first in reversed(self._escaped_characters):
            text = F.replace(text, F.lit(_to_char_reference(first)), F.lit(first))
        return text

    def read_turns(self, formatted: Column) -> Column:
        """The ``role`` and ``text`` of each turn of a formatted string; placeholders stay."""

        def read(turn: Column) -> Column:
            body = F.substring_index(turn, _END, 1)
            role, text = (
                self.unescape(F.substring_index(body, _CONTENT, at)) for at in (1, -1)
            )
            return F.struct(role.alias("role"), text.alias("text"))

        turns = F.filter(
            F.split(formatted, re.escape(_TURN)), lambda _, place: place > 0
        )
        return F.transform(turns, read)

    def read_trained_text(self, formatted: Column, loss_spans: Column) -> Column:
        """All text under the loss mask, unescaped, with nothing in between."""

        def read(span: Column) -> Column:
            return self.unescape(
                F.substring(formatted, span["start"] + 1, span["length"])
            )

        return F.array_join(F.transform(loss_spans, read), "")

    @property
    def _escaped_characters(self) -> list[str]:
        return list(
            dict.fromkeys(text[0] for text in ("&", _MARKER_START, *self.reserved))
        )


class PartVisitor(ABC):
    """Builds one expression for parts of all kinds from a method for each."""

    def visit(self, part: Column) -> Column:
        """A part without a type is text, and one of an unknown type is a document."""
        kind = F.coalesce(part["type"], F.lit("text"))
        return (
            F.when(kind == "text", self.text(part))
            .when(kind == "image", self.image(part))
            .when(kind == "audio", self.audio(part))
            .otherwise(self.document(part))
        )

    @abstractmethod
    def text(self, part: Column) -> Column:
        """The value for a part with ``text``."""

    @abstractmethod
    def image(self, part: Column) -> Column:
        """The value for a part with ``uri``, ``width`` and ``height``."""

    @abstractmethod
    def audio(self, part: Column) -> Column:
        """The value for a part with ``uri`` and ``seconds``."""

    @abstractmethod
    def document(self, part: Column) -> Column:
        """The value for a part with ``uri`` and ``pages``."""


@dataclass(frozen=True)
class _Flattener(PartVisitor):
    """Turns a part into a piece of the formatted string."""

    template: ChatTemplate

    def text(self, part: Column) -> Column:
        text = F.coalesce(part["text"], F.lit(""))
        return _build_piece(
            "text", self.template.text_tokens(text), text=self.template.escape(text)
        )

    def image(self, part: Column) -> Column:
        across, down = (
            F.ceil(_valid_size_or_null(part[side]) / self.template.patch_pixels)
            for side in ("width", "height")
        )
        return self._attachment("image", part, across * down)

    def audio(self, part: Column) -> Column:
        tokens = F.ceil(
            _valid_size_or_null(part["seconds"]) * self.template.tokens_per_second
        )
        return self._attachment("audio", part, tokens)

    def document(self, part: Column) -> Column:
        tokens = _valid_size_or_null(part["pages"]) * self.template.tokens_per_page
        return self._attachment("document", part, tokens)

    def _attachment(self, kind: str, part: Column, tokens: Column) -> Column:
        tokens = F.coalesce(tokens, F.lit(self.template.default_tokens))
        return _build_piece(kind, tokens, uri=part["uri"])


def format_chats(
    turns: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    turns_per_segment: int = TURNS_PER_SEGMENT,
) -> DataFrame:
    """Format a table of ``conv_id``, ``turn``, ``role`` and ``parts``, in one shuffle.

    There is one row per conversation and ``segment``, which is the turn number divided by
    ``turns_per_segment``. So an endless conversation is spread over rows and tasks, and its
    segments in order are the whole of it. A row has ``n_turns``, the ``formatted`` string,
    ``n_tokens`` with attachments expanded, the ``loss_spans`` (``start`` from 0 and ``length`` in
    code points) over the text parts of trained roles, and ``attachments`` (``number``, ``kind``,
    ``uri``, ``tokens``, ``start``).

    A null role, text or list of parts counts as empty. Turns without a number close segment 0.
    Ties go by role, then content, and repeated rows are repeated turns. Null is a conversation id
    like any other. Further columns are not read, and an empty table gives no rows.
    """
    rows = turns.select(
        "conv_id",
        F.zeroifnull(F.floor(F.col("turn") / turns_per_segment)).alias("segment"),
        "turn",
        F.coalesce("role", F.lit("")).alias("role"),
        F.coalesce("parts", F.array()).alias("parts"),
    )
    pieces = _with_piece_offsets(_explode_turns(rows, template))
    is_trained = (F.col("kind") == "text") & F.col("role").isin(*template.trained_roles)
    loss_span = F.when(is_trained & (F.col("length") > 0), F.struct("start", "length"))
    attachment = F.when(
        _is_attachment(), F.struct("number", "kind", "uri", "tokens", "start")
    )

    def in_order(value: Column) -> Column:
        return F.sort_array(F.collect_list(value))

    return pieces.groupBy("conv_id", "segment").agg(
        F.max("turn_no").cast("bigint").alias("n_turns"),
        F.array_join(in_order(F.struct("start", "text"))["text"], "").alias(
            "formatted"
        ),
        F.sum("tokens").alias("n_tokens"),
        in_order(loss_span).alias("loss_spans"),
        in_order(attachment).alias("attachments"),
    )


def digest_chats(
    chats: DataFrame, template: ChatTemplate = ChatTemplate()
) -> DataFrame:
    """Read formatted conversations back and digest them, to audit a template against its input.

    Per ``conv_id``: ``n_turns``, ``turns_sha256`` (of role, newline, text, newline for each turn),
    ``loss_chars`` and ``loss_sha256`` (of the text under the loss mask), ``formatted_chars``,
    ``n_tokens`` and ``n_attachments``. A digest cannot be split, so this brings all the text of a
    conversation into one row.
    """
    formatted = F.col("formatted")
    lines = F.transform(
        template.read_turns(formatted),
        lambda turn: F.concat(turn["role"], F.lit("\n"), turn["text"], F.lit("\n")),
    )
    trained = template.read_trained_text(formatted, F.col("loss_spans"))
    segment = F.struct("segment", lines.alias("lines"), trained.alias("trained"))
    conversations = chats.groupBy("conv_id").agg(
        F.sort_array(F.collect_list(segment)).alias("segments"),
        F.sum(F.length(formatted)).alias("formatted_chars"),
        F.sum("n_tokens").alias("n_tokens"),
        F.sum(F.size("attachments")).alias("n_attachments"),
    )
    all_lines = F.flatten("segments.lines")
    all_trained = F.array_join("segments.trained", "")
    return conversations.select(
        "conv_id",
        F.size(all_lines).cast("bigint").alias("n_turns"),
        F.sha2(F.array_join(all_lines, ""), 256).alias("turns_sha256"),
        F.length(all_trained).cast("bigint").alias("loss_chars"),
        F.sha2(all_trained, 256).alias("loss_sha256"),
        "formatted_chars",
        "n_tokens",
        "n_attachments",
    )


def audit_chats(
    turns: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    turns_per_segment: int = TURNS_PER_SEGMENT,
) -> DataFrame:
    """The :func:`digest_chats` of :func:`format_chats`, with the same rows and less shuffling.

    A conversation with no more turns than a segment is formatted and read back by one task, so its
    text moves once. Only a longer one is spread over tasks and then gathered for its digest.
    """

    def audit(rows: DataFrame) -> DataFrame:
        return digest_chats(format_chats(rows, template, turns_per_segment), template)

    # Inside a struct, the null id joins like any other.
    keyed = turns.select(
        "conv_id", "turn", "role", "parts", F.struct("conv_id").alias("key")
    )
    long = materialize(
        keyed.groupBy("key").count().filter(F.col("count") > turns_per_segment)
    )
    if long.row_count == 0:
        long.release()
        return audit(keyed.repartition("conv_id"))
    marked = join_many_to_one(keyed, long, ["key"])
    is_long = F.col("count").isNotNull()
    return audit(marked.filter(~is_long).repartition("conv_id")).union(
        audit(marked.filter(is_long))
    )


def _to_char_reference(character: str) -> str:
    return f"&#{ord(character)};"


def _valid_size_or_null(value: Column) -> Column:
    """The value if it can be the size of an attachment, else null."""
    return F.when((value > 0) & (value < 2**31), value.cast("double"))


def _build_piece(
    kind: str, tokens: Column, text: Column | None = None, uri: Column | None = None
) -> Column:
    return F.struct(
        F.lit(kind).alias("kind"),
        F.lit(text).cast("string").alias("text"),
        F.lit(uri).cast("string").alias("uri"),
        tokens.cast("bigint").alias("tokens"),
    )


def _is_attachment() -> Column:
    return ~F.col("kind").isin("text", "marker")


def _explode_turns(turns: DataFrame, template: ChatTemplate) -> DataFrame:
    """One row for the opening of each turn, for each of its parts, and for its end."""
    order = (F.col("turn").asc_nulls_last(), "role", "parts")
    turn_no = F.row_number().over(
        Window.partitionBy("conv_id", "segment").orderBy(*order)
    )
    role = F.col("role")
    header = F.concat(F.lit(_TURN), template.escape(role), F.lit(_CONTENT))
    pieces = F.concat(
        F.array(_build_piece("marker", template.text_tokens(role) + 2, header)),
        F.transform("parts", _Flattener(template).visit),
        F.array(_build_piece("marker", F.lit(1), F.lit(_END))),
    )
    return (
        turns.withColumn("turn_no", turn_no)
        .select("*", F.posexplode(pieces).alias("piece_no", "piece"))
        .select("conv_id", "segment", "turn_no", "piece_no", "role", "piece.*")
    )


def _with_piece_offsets(pieces: DataFrame) -> DataFrame:
    """Number the attachments, write their placeholders, and add ``start`` and ``length``."""
    in_segment = Window.partitionBy("conv_id", "segment").orderBy("turn_no", "piece_no")
    so_far = in_segment.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    placeholder = F.format_string("<|%s:%d|>", "kind", "number")
    return (
        pieces.withColumn("number", F.count_if(_is_attachment()).over(so_far))
        .withColumn(
            "text", F.when(_is_attachment(), placeholder).otherwise(F.col("text"))
        )
        .withColumn("length", F.length("text"))
        .withColumn(
            "start", (F.sum("length").over(so_far) - F.col("length")).cast("int")
        )
    )
