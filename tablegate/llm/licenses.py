"""Detect license notices by matching templates compiled into word-level finite automata.

A template is the text of a notice with two kinds of markup, modeled on the SPDX
license templates:

- ``[text]`` is an optional group: it matches in full or is skipped. Groups may be nested.
- ``<name:n>`` is a placeholder: it matches any 1 to ``n`` words, such as a copyright holder's name.

All other text is required and must match exactly. Only ASCII case, ASCII punctuation and
whitespace are ignored, so line wrapping and comment markers don't prevent a match.
"""

from __future__ import annotations

import re
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from tablegate.llm.batches import map_texts, with_struct_fields
from tablegate.llm.license_templates import MENTION_TEMPLATES, NOTICE_TEMPLATES
from tablegate.llm.words import TokenizedTexts

# All ASCII characters except digits and lowercase letters. A to Z are lower-cased before splitting.
SEPARATORS = bytes([*range(0x00, 0x30), *range(0x3A, 0x61), *range(0x7B, 0x80)])

_MARKUP = re.compile(r"(\[|\]|<[^<>]*>)")
_PLACEHOLDER = re.compile(r"<\w+:([1-9][0-9]*)>")
_SCAN_RESULT_SCHEMA = (
    "n_words long, matches array<struct<label:string,start:long,end:long,wording:long>>"
)


@dataclass(frozen=True)
class Automaton:
    """A nondeterministic finite automaton (NFA) whose states form a chain ending in the accepting state.

    State ``s`` consumes the word ``reads[s]``, or any word if that is None, and transitions to ``s + 1``.
    ``reach[s]`` is the epsilon closure of ``s``: the states reachable without consuming input, including ``s``.
    """

    label: str
    reads: tuple[bytes | None, ...]
    reach: tuple[tuple[int, ...], ...]

    @classmethod
    def compile(cls, label: str, template: str) -> Automaton:
        """Compile a template into an NFA.

        Raises ``ValueError`` if the markup is malformed, or if a match could be empty or start with a placeholder.
        """
        symbols, epsilon_edges, open_groups = [], [], []
        for part in _MARKUP.split(template):
            if part == "[":
                open_groups.append(len(symbols))
            elif part == "]" and open_groups:
                epsilon_edges.append((open_groups.pop(), len(symbols)))
            elif placeholder := _PLACEHOLDER.fullmatch(part):
                end_state = len(symbols) + int(placeholder[1])
                epsilon_edges += [
                    (state, end_state) for state in range(len(symbols) + 1, end_state)
                ]
                symbols += [None] * int(placeholder[1])
            elif set(part) & set("]<>"):
                raise ValueError(f"Template {label} has stray markup in {part!r}")
            else:
                symbols += TokenizedTexts([part.encode()], SEPARATORS, lower=True)
        if open_groups:
            raise ValueError(
                f"Template {label} has an optional region that is never closed"
            )
        closures = [{state} for state in range(len(symbols) + 1)]
        for source, target in sorted(epsilon_edges, reverse=True):
            closures[source] |= closures[target]
        if any(
            state == len(symbols) or symbols[state] is None for state in closures[0]
        ):
            raise ValueError(
                f"Template {label} must begin with wording of its own and have some that is mandatory"
            )
        return cls(
            label, tuple(symbols), tuple(tuple(sorted(states)) for states in closures)
        )

    def possible_words(self, depth: int) -> Iterator[list[bytes]]:
        """Yield the words allowed at each of the first ``depth`` positions of a match.

        Stops early once a match could end or reach a placeholder.
        """
        states = set(self.reach[0])
        for _ in range(depth):
            if len(self.reads) in states or any(
                self.reads[state] is None for state in states
            ):
                return
            yield [self.reads[state] for state in states]
            states = {
                next_state for state in states for next_state in self.reach[state + 1]
            }

    def match(
        self, words: TokenizedTexts, start: int, stop: int
    ) -> tuple[int, int] | None:
        """Return (end, literal word count) for the match at ``start`` with the most literal words, or None."""
        accept_state = len(self.reads)
        active_states = dict.fromkeys(self.reach[0], 0)
        best_match = None
        for position in range(start, stop):
            word, next_states = words[position], {}
            for state, literal_count in active_states.items():
                if state != accept_state and self.reads[state] in (word, None):
                    literal_count += self.reads[state] is not None
                    for target in self.reach[state + 1]:
                        next_states[target] = max(
                            literal_count, next_states.get(target, 0)
                        )
            if accept_state in next_states and (
                best_match is None or next_states[accept_state] > best_match[1]
            ):
                best_match = (position + 1, next_states[accept_state])
            if not (active_states := next_states):
                break
        return best_match


def scan_licenses(
    docs: DataFrame,
    templates: Sequence[tuple[str, str]] = (*MENTION_TEMPLATES, *NOTICE_TEMPLATES),
) -> DataFrame:
    """Scan each text for the (label, template) pairs and add ``n_words`` and ``matches``, without a shuffle.

    A word is a run of ASCII letters, digits and non-ASCII characters. Each match has a ``label``,
    zero-based ``start`` and exclusive ``end`` word offsets, and ``wording``, the number of words matched
    literally. Matches are sorted by start, end and label, and may overlap. If several matches of one
    template share an end offset, only the longest is returned. Null or empty texts have no matches, and
    long texts are not truncated. Only ``text`` is read; existing columns with an output name are replaced.
    Duplicate rows get identical matches, and empty input returns no rows.
    """
    automata = [Automaton.compile(label, template) for label, template in templates]

    def scan_chunk(texts: list[bytes]) -> dict:
        words = TokenizedTexts(texts, SEPARATORS, lower=True)
        matches_by_text = [[] for _ in texts]
        for automaton in automata:
            seen_ends = set()
            for start in _find_candidate_starts(automaton, words).tolist():
                text_index = words.owner[start]
                text_start, text_end = words.first[text_index : text_index + 2].tolist()
                if (match := automaton.match(words, start, text_end)) and match[
                    0
                ] not in seen_ends:
                    seen_ends.add(match[0])
                    matches_by_text[text_index].append(
                        (
                            automaton.label,
                            start - text_start,
                            match[0] - text_start,
                            match[1],
                        )
                    )
        sorted_matches = [
            sorted(matches, key=lambda match: (match[1], match[2], match[0]))
            for matches in matches_by_text
        ]
        return {"n_words": words.counts, "matches": sorted_matches}

    return with_struct_fields(docs, map_texts(scan_chunk, _SCAN_RESULT_SCHEMA, "text"))


def _find_candidate_starts(
    automaton: Automaton, words: TokenizedTexts, depth: int = 4
) -> np.ndarray:
    """Prefilter start positions with a vectorized prefix check, so the full NFA runs on only a few candidates."""
    codes, distinct = words.encoded()
    starts = None
    for offset, allowed_words in enumerate(automaton.possible_words(depth)):
        is_allowed = pc.is_in(
            distinct, pa.array(allowed_words, distinct.type)
        ).to_numpy(zero_copy_only=False)
        if starts is None:
            starts = np.flatnonzero(is_allowed.take(codes))
        else:
            starts = starts[is_allowed[codes.take(starts + offset, mode="clip")]]
        if not len(starts):
            break
    return starts
