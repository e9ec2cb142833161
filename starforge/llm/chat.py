"""Formatting of conversations as training texts, with built-in SQL functions only.

Turns are collected by conversation and sorted; neighbours of one role become
one block with a marker between them:

    <|turn|>user<|text|>first<|more|>second<|end|><|turn|>assistant<|text|>...<|end|>

The result is a list of segments whose texts, joined, are the formatted text.
``loss`` marks the segments to learn from: what the assistant said, without any
marker.  Strings inside a text that could be read as control strings, of this
template or of other common ones, get a backslash after their first character,
and one more if they had some there already, so that the change can be undone.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

TURN, TEXT, MORE, END = "<|turn|>", "<|text|>", "<|more|>", "<|end|>"
LEARNED_ROLE = "assistant"

# What follows the first character of a control string: of <|...|>, <s>, </s>, <<SYS>>, [INST] and [/INST].
_CONTROL = r"(?=\\||/?s>|<SYS|/?INST\\]|</SYS)"


def escaped(value: str) -> str:
    """SQL for ``value`` without control strings."""
    return rf"regexp_replace({value}, '([<\\[])(\\\\*){_CONTROL}', '$1\\\\$2')"


def unescaped(value: str) -> str:
    """SQL that undoes :func:`escaped`."""
    return rf"regexp_replace({value}, '([<\\[])\\\\(\\\\*){_CONTROL}', '$1$2')"


def format_conversations(turns: DataFrame) -> DataFrame:
    """One row per conversation: ``conv_id`` and ``segments``, an array of (text, loss).

    ``turns`` has ``conv_id``, ``turn``, ``role`` and ``text``; other columns are
    ignored.  Turns are ordered by number, then role, then text, a null number
    first.  A null role or text is empty.  A null ``conv_id`` is a conversation
    like any other.
    """
    return turns.sparkSession.sql(
        f"""WITH sorted AS (
              SELECT conv_id, array_sort(collect_list(struct(turn, coalesce(role, '') AS role, coalesce(text, '') AS text)),
                (a, b) -> CASE WHEN a.turn IS NULL AND b.turn IS NOT NULL THEN -1
                               WHEN b.turn IS NULL AND a.turn IS NOT NULL THEN 1
                               WHEN a.turn < b.turn THEN -1 WHEN a.turn > b.turn THEN 1
                               WHEN a.role < b.role THEN -1 WHEN a.role > b.role THEN 1
                               WHEN a.text < b.text THEN -1 WHEN a.text > b.text THEN 1 ELSE 0 END) AS turns
              FROM {{t}} GROUP BY conv_id),
            starts AS (
              -- Positions at which the role changes, and the end.
              SELECT conv_id, turns, transform(array(turns), t -> concat(filter(sequence(1, size(t)),
                  i -> i = 1 OR element_at(t, i).role <> element_at(t, greatest(i - 1, 1)).role), array(size(t) + 1)))[0] AS starts
              FROM sorted),
            blocks AS (
              SELECT conv_id, transform(array(struct(turns, starts)), x -> transform(sequence(1, size(x.starts) - 1),
                  k -> slice(x.turns, element_at(x.starts, k), element_at(x.starts, k + 1) - element_at(x.starts, k))))[0] AS blocks
              FROM starts)
            SELECT conv_id, flatten(transform(blocks, b -> concat(
                array(struct(concat('{TURN}', {escaped('b[0].role')}, '{TEXT}') AS text, false AS loss)),
                flatten(transform(b, (t, i) -> concat(
                  IF(i = 0, array(), array(struct('{MORE}' AS text, false AS loss))),
                  array(struct({escaped('t.text')} AS text, t.role = '{LEARNED_ROLE}' AS loss))))),
                array(struct('{END}' AS text, false AS loss))))) AS segments
            FROM blocks""", t=turns)


def read_back(formatted: DataFrame) -> DataFrame:
    """``conv_id``, the original ``turns`` (role, text) parsed from the joined text, ``learned`` (the
    unescaped texts under the loss mask) and ``formatted``."""
    return formatted.sparkSession.sql(
        rf"""SELECT conv_id, formatted, learned, flatten(transform(
                 split(substring(formatted, {len(TURN) + 1}), '<\\|turn\\|>'),
                 block -> transform(split(substring_index(substring(block, instr(block, '{TEXT}') + {len(TEXT)}), '{END}', 1),
                                          '<\\|more\\|>'),
                                    t -> struct({unescaped(f"substring_index(block, '{TEXT}', 1)")} AS role,
                                                {unescaped('t')} AS text)))) AS turns
             FROM (SELECT conv_id, array_join(transform(segments, s -> s.text), '') AS formatted,
                     transform(filter(segments, s -> s.loss), s -> {unescaped('s.text')}) AS learned FROM {{f}})""", f=formatted)


def conversation_digests(turns: DataFrame) -> DataFrame:
    """Format ``turns`` and return what can be read back from the result, as counts and SHA-256 digests.

    ``turns_sha256`` covers role, line feed, text, line feed of every turn;
    ``loss_sha256`` and ``loss_chars`` cover the assistant's texts.
    """
    return turns.sparkSession.sql(
        """SELECT conv_id, CAST(size(turns) AS BIGINT) AS n_turns,
             sha2(array_join(transform(turns, t -> concat(t.role, '\\n', t.text, '\\n')), ''), 256) AS turns_sha256,
             CAST(char_length(array_join(learned, '')) AS BIGINT) AS loss_chars,
             sha2(array_join(learned, ''), 256) AS loss_sha256,
             CAST(char_length(formatted) AS BIGINT) AS formatted_chars
           FROM {r}""", r=read_back(format_conversations(turns)))
