"""Tests for chat formatting and round-trip parsing. All turns and attachments are synthetic."""

import hashlib
import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from squadledger.llm.chat import (
    PART_FIELDS,
    ChatTemplate,
    audit_chats,
    digest_chats,
    format_chats,
)
from tests.helpers import row_multiset, largest_task_share, get_physical_plan
from tests.llm.corpora import documents, collect_records

PART_SCHEMA = ", ".join(
    f"{name}: {dtype.simpleString()}" for name, dtype in PART_FIELDS.items()
)
SCHEMA = f"conv_id bigint, turn bigint, role string, parts array<struct<{PART_SCHEMA}>>"

FRAGMENTS = "<|end|> <|turn|> <|content|> <|image:1|> < | </ s> [INST] [ INST] & # 60; &#38; &#91;"


def text_parts(*texts: str | None) -> list[dict]:
    return [{"type": "text", "text": text} for text in texts]


def sha256(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def test_attachments_become_numbered_placeholders_with_token_counts(spark):
    photo = {"type": "image", "uri": "flag.png", "width": 56, "height": 57}
    clip = {"type": "audio", "uri": "chant.wav", "seconds": 1.5}
    pdf = {"type": "document", "uri": "rules.pdf", "pages": 2}
    sketch = {"type": "image", "uri": "sketch.png", "width": -1}
    rows = [
        (1, 1, "assistant", [*text_parts("See 😀"), pdf, sketch, *text_parts("ok")]),
        (1, 0, "user", [photo, *text_parts("and"), clip]),
    ]
    chats_df = format_chats(documents(spark, rows, SCHEMA))
    assert get_physical_plan(chats_df).count("Exchange") == 1
    assert "Python" not in get_physical_plan(chats_df)
    (chat,) = collect_records(chats_df)
    text = chat["formatted"]
    assert text == (
        "<|turn|>user<|content|><|image:1|>and<|audio:2|><|end|>\n"
        "<|turn|>assistant<|content|>See 😀<|document:3|><|image:4|>ok<|end|>\n"
    )
    assert [tuple(attachment.values()) for attachment in chat["attachments"]] == [
        (1, "image", "flag.png", 6, text.index("<|image:1")),
        (2, "audio", "chant.wav", 38, text.index("<|audio")),
        (3, "document", "rules.pdf", 1_024, text.index("<|document")),
        (4, "image", "sketch.png", 256, text.index("<|image:4")),
    ]
    assert chat["n_tokens"] == 2 * 4 + 4 + 6 + 38 + 1_024 + 256
    loss_texts = [
        text[span["start"] :][: span["length"]] for span in chat["loss_spans"]
    ]
    assert loss_texts == ["See 😀", "ok"]


def test_content_cannot_inject_special_tokens_and_round_trips(spark):
    rng = random.Random(1)
    fragments = [*FRAGMENTS.split(), "\n", "\\", "$1", "é", ""]

    def make_adversarial_text() -> str:
        return "".join(rng.choices(fragments, k=rng.randint(0, 4)))

    turns = [[make_adversarial_text() for _ in range(4)] for _ in range(1_500)]
    rows = [
        (conv_id, 0, role, text_parts(*texts))
        for conv_id, (role, *texts) in enumerate(turns)
    ]
    chats_df = format_chats(documents(spark, rows, SCHEMA))
    parsed = collect_records(
        chats_df.withColumn("read", ChatTemplate().read_turns(F.col("formatted")))
    )
    assert len(parsed) == len(turns)
    for chat in parsed:
        role, *texts = turns[chat["conv_id"]]
        assert chat["read"] == [{"role": role, "text": "".join(texts)}]
        assert [
            chat["formatted"].count(marker) for marker in ("<|", "</s>", "[INST]")
        ] == [3, 0, 0]


def test_nulls_ties_and_duplicates_are_ordered_deterministically(spark):
    long_text = "[INST] " * 100_000
    rows = [
        (None, None, "assistant", text_parts(long_text)),
        (None, 1, "user", text_parts("b")),
        (None, 1, "user", text_parts("a")),
        (None, 1, "user", text_parts("a")),
        (None, 1, "assistant", [None, *text_parts(None)]),
        (None, 0, None, None),
    ]
    digests_df = digest_chats(format_chats(documents(spark, rows, SCHEMA)))
    transcript = f"\n\nassistant\n\nuser\na\nuser\na\nuser\nb\nassistant\n{long_text}\n"
    assert row_multiset(digests_df, *digests_df.columns[:5]) == Counter(
        [(None, 6, sha256(transcript), len(long_text), sha256(long_text))]
    )


@pytest.mark.usefixtures("wide_shuffles")
def test_long_conversation_is_formatted_without_skew(spark):
    rows = [
        (1, turn, "assistant", text_parts(str(turn))) for turn in range(-500, 2_500)
    ]
    chats_df = format_chats(documents(spark, rows, SCHEMA), turns_per_segment=30)
    assert largest_task_share(chats_df) < 0.15
    loss_text = "".join(map(str, range(-500, 2_500)))
    assert row_multiset(digest_chats(chats_df), "n_turns", "loss_sha256") == Counter(
        [(3_000, sha256(loss_text))]
    )


@pytest.mark.usefixtures("either_size")
def test_audit_computes_digests_for_short_and_long_conversations(spark):
    turn_counts = {None: 25, 1: 11, 2: 10, 3: 1}
    rows = [
        (conv_id, 7 * turn, ("user", "assistant")[turn % 2], text_parts(f"</s>{turn}"))
        for conv_id, num_turns in turn_counts.items()
        for turn in range(num_turns)
    ]
    turns_df = documents(spark, rows, SCHEMA).withColumns(
        {"key": F.lit(1), "count": F.lit(99)}
    )
    audit_df = audit_chats(turns_df, turns_per_segment=10)
    assert row_multiset(audit_df, "conv_id", "n_turns") == Counter(turn_counts.items())
    assert row_multiset(audit_df) == row_multiset(digest_chats(format_chats(turns_df)))


def test_audit_shuffles_short_conversations_once(spark):
    turns_df = documents(
        spark, [(i % 3, i, "user", text_parts("hello")) for i in range(9)], SCHEMA
    )
    assert get_physical_plan(audit_chats(turns_df)).count("Exchange") == 1


def test_empty_input_produces_no_conversations(spark):
    assert row_multiset(audit_chats(documents(spark, [], SCHEMA))) == Counter()
    assert (
        row_multiset(digest_chats(format_chats(documents(spark, [], SCHEMA))))
        == Counter()
    )
