"""Chat turns as one training text each conversation, with typed content parts.

A turn's content is a list of parts. Text goes in as it is; an image, audio clip
or document leaves a placeholder in its place, and an attachment entry with its
reference and the number of tokens that the placeholder expands to. The text
comes in segments that say whether a model learns from them.

Markers cannot be forged. Wherever a text holds the start of a control string,
of this template or of the common ``[INST]`` kind, a backslash is put after its
first character, and one more if there are some already. Taking one away gives
the text back, whatever it held. Text parts that follow each other are escaped as
one text, so a control string cannot hide in two of them.

Defined results for unusual rows: null texts, roles and part lists are empty;
turns with equal numbers follow each other by role and content; repeated turns
stay; rows without a conversation id form one conversation; parts of an unknown
type are skipped; a table without rows gives no rows.

A conversation is one record of the result, so its turns must fit in a task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

TURN, CONTENT, END = "<|turn|>", "<|content|>", "<|end|>"
PLACEHOLDERS = {"image": "<|image|>", "audio": "<|audio|>", "document": "<|document|>"}
#: What follows the first character of a control string.
CONTROL = r"(\||/?s>|/?INST\]|/?SYS>)"

#: An image takes a token for each square of this many pixels a side.
IMAGE_PATCH = 28
AUDIO_TOKENS_PER_SECOND = 25
DOCUMENT_TOKENS_PER_PAGE = 1_000

PART = "struct<type: string, text: string, ref: string, width: int, height: int, seconds: double, pages: int>"


def escape(text: Column) -> Column:
    return F.regexp_replace(text, r"([<\[])(\\*)" + CONTROL, r"$1\\$2$3")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"([<\[])\\(\\*)" + CONTROL, "$1$2$3")


def text_parts(text: Column | str) -> Column:
    """A part list that holds a plain text."""
    text = F.col(text) if isinstance(text, str) else text
    media = ("ref", "string"), ("width", "int"), ("height", "int"), ("seconds", "double"), ("pages", "int")
    return F.array(F.struct(F.lit("text").alias("type"), text.alias("text"), *[F.lit(None).cast(t).alias(n) for n, t in media]))


def expanded_tokens(part: Column) -> Column:
    """How many tokens the placeholder of an attachment stands for."""
    patches = F.ceil(part.width / IMAGE_PATCH) * F.ceil(part.height / IMAGE_PATCH)
    tokens = (
        F.when(part.type == "image", patches)
        .when(part.type == "audio", F.ceil(part.seconds * AUDIO_TOKENS_PER_SECOND))
        .when(part.type == "document", part.pages * DOCUMENT_TOKENS_PER_PAGE)
    )
    return F.coalesce(tokens, F.lit(1)).cast("long")


def _placeholder(part: Column) -> Column:
    """What an attachment leaves in the text; null for other parts."""
    kinds = [x for kind, placeholder in PLACEHOLDERS.items() for x in (F.lit(kind), F.lit(placeholder))]
    return F.create_map(*kinds)[F.coalesce(part.type, F.lit(""))]


def flatten_parts(parts: Column) -> Column:
    """The parts as one text. Text waits until an attachment or the end, and is then escaped."""

    def visit(seen: Column, part: Column) -> Column:
        shown, text = _placeholder(part), F.when(part.type == "text", part.text)
        return F.struct(
            F.when(shown.isNull(), seen.done).otherwise(F.concat(seen.done, escape(seen.text), shown)).alias("done"),
            F.when(shown.isNull(), F.concat(seen.text, F.coalesce(text, F.lit("")))).otherwise("").alias("text"),
        )

    start = F.struct(F.lit("").alias("done"), F.lit("").alias("text"))
    return F.aggregate(parts, start, visit, lambda seen: F.concat(seen.done, escape(seen.text)))


def format_chats(turns: DataFrame, learned_roles: tuple[str, ...] = ("assistant",)) -> DataFrame:
    """One row per conversation: ``conv_id, formatted, segments, attachments, expanded_tokens``.

    ``turns`` has ``conv_id, turn, role`` and ``parts``, an array of ``PART``.
    ``segments`` are ``text, loss``, and joined they are ``formatted``.
    """
    role, parts = F.coalesce("role", F.lit("")), F.coalesce("parts", F.array().cast(f"array<{PART}>"))
    ordered = (
        turns.select("conv_id", F.struct("turn", role.alias("role"), parts.alias("parts")).alias("turn"))
        .groupBy("conv_id")
        .agg(F.sort_array(F.collect_list("turn")).alias("turns"))
    )
    segment = lambda text, loss: F.struct(text.alias("text"), loss.alias("loss"))
    turn_segments = lambda t: F.array(
        segment(F.concat(F.lit(TURN), escape(t.role), F.lit(CONTENT)), F.lit(False)),
        segment(flatten_parts(t.parts), t.role.isin(*learned_roles)),
        segment(F.lit(END), F.lit(False)),
    )
    attached = lambda t: F.transform(
        F.filter(t.parts, lambda p: p.type.isin(*PLACEHOLDERS)),
        lambda p: F.struct(t.turn.alias("turn"), p.type.alias("type"), p.ref.alias("ref"), expanded_tokens(p).alias("tokens")),
    )
    return (
        ordered.select(
            "conv_id",
            F.flatten(F.transform("turns", turn_segments)).alias("segments"),
            F.flatten(F.transform("turns", attached)).alias("attachments"),
        )
        .withColumn("formatted", F.array_join("segments.text", ""))
        .withColumn("expanded_tokens", F.aggregate("attachments.tokens", F.lit(0).cast("long"), lambda a, b: a + b))
    )


def read_turns(formatted: Column | str) -> Column:
    """The turns of a formatted conversation: an array of ``role, text``."""
    quoted = lambda marker: marker.replace("|", r"\|")
    turn = lambda x: F.struct(
        unescape(F.split(x, quoted(CONTENT))[0]).alias("role"),
        unescape(F.replace(F.split(x, quoted(CONTENT))[1], F.lit(END), F.lit(""))).alias("text"),
    )
    return F.transform(F.filter(F.split(formatted, quoted(TURN)), lambda x: x != ""), turn)


def learned_text(segments: Column | str) -> Column:
    """All text that a model learns from, without escapes."""
    segments = F.col(segments) if isinstance(segments, str) else segments
    return F.array_join(F.transform(F.filter(segments, lambda s: s.loss), lambda s: unescape(s.text)), "")


def chat_digests(turns: DataFrame) -> DataFrame:
    """What can be read back from each formatted conversation, as counts and digests.

    ``turns`` has ``conv_id, turn, role, text``.
    """
    chats = format_chats(turns.select("conv_id", "turn", "role", text_parts("text").alias("parts")))
    back = chats.select("conv_id", "formatted", read_turns("formatted").alias("turns"), learned_text("segments").alias("learned"))
    lines = F.transform("turns", lambda t: F.concat(t.role, F.lit("\n"), t.text, F.lit("\n")))
    return back.select(
        "conv_id",
        F.size("turns").cast("long").alias("n_turns"),
        F.sha2(F.array_join(lines, ""), 256).alias("turns_sha256"),
        F.char_length("learned").cast("long").alias("loss_chars"),
        F.sha2("learned", 256).alias("loss_sha256"),
        F.char_length("formatted").cast("long").alias("formatted_chars"),
    )
