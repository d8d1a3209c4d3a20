"""Extract message fields from log lines.

A message's pattern allows any padding, and Spark evaluates a regex once per extracted group.
However, nearly all lines are in the service's canonical format, with one word per field. These
take a fast path of one cheap match and a split on spaces, which is about three times as fast.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, col, regexp_extract, size, split, when

from lanemeter.functions.text import trimmed
from lanemeter.operators.frames import evaluate_once

# Fast-path field patterns. A word is visible ASCII up to, but not including, the pipe character.
WORD, DIGITS = "[!-{]+", "[0-9]+"


@dataclass(frozen=True)
class LogMessagePattern:
    """The regex patterns used to extract fields from a log message.

    Attributes:
        pattern: The general regex for the message, with one capture group per field.
        usual: The fast-path special case of `pattern`, as tokens separated by single spaces: the
            label that starts `pattern`, then literal text, and `WORD` or `DIGITS` for each field.
    """

    pattern: str
    usual: str

    def extract(self, lines: DataFrame) -> DataFrame:
        """Add `fields`: the trimmed groups of the first match in `line_text`, or null if none."""
        label, *tokens = self.usual.split(" ")
        indices = [
            i for i, token in enumerate(tokens) if token.startswith((WORD, DIGITS))
        ]
        line, words = col("line_text"), col("_words")

        # Everything after the label is optional, so only the label's first occurrence is tried.
        fast_path_match = regexp_extract(line, f"{label}(?: ({' '.join(tokens)}))?", 1)
        groups = (
            regexp_extract(line, self.pattern, group + 1)
            for group in range(len(indices))
        )
        fields = when(size(words) > 1, array(*(words[i] for i in indices))).when(
            line.rlike(self.pattern), array(*map(trimmed, groups))
        )
        tokenized = evaluate_once(lines, _words=split(fast_path_match, " "))
        return evaluate_once(tokenized, fields=fields).drop("_words")
