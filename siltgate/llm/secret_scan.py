"""Detect credentials in text using known patterns and sliding-window entropy.

The known patterns cover assignments to names such as ``password``, cloud access keys and long
hexadecimal strings. In addition, any long run of key characters that mixes letters and digits is a
candidate. For each character class, a window slides over the candidate's runs of that class,
updating character counts in constant time. Windows with entropy close to that of a random string
from the class are merged into spans, which are reported unless the allow-list covers them.
"""

import math
import re
from collections import Counter
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from siltgate.llm import columns


@dataclass(frozen=True)
class SecretPattern:
    """A regex whose matches are secrets if ``group`` has at least ``min_length`` characters."""

    kind: str
    pattern: str
    min_length: int = 0
    group: int = 0


@dataclass(frozen=True)
class CharacterClass:
    """A key alphabet with its window size and entropy threshold in bits per character.

    ``characters`` is the body of a regex character class, without brackets or negation.
    """

    kind: str
    characters: str
    window: int
    min_entropy: float


def entropy_threshold_for_recall(
    alphabet_size: int, window: int, recall: float = 0.99
) -> float:
    """Return the entropy threshold met by at least a ``recall`` fraction of random windows.

    Entropy depends only on character counts, so this enumerates integer partitions of ``window``.
    """

    def iter_partitions(length: int, max_part: int) -> Iterator[tuple[int, ...]]:
        if not length:
            yield ()
        for count in range(1, min(length, max_part) + 1):
            yield from (
                (count, *rest) for rest in iter_partitions(length - count, count)
            )

    def entropy(counts: tuple[int, ...]) -> float:
        return (
            math.log2(window)
            - sum(count * math.log2(count) for count in counts) / window
        )

    num_windows = 0
    for counts in sorted(iter_partitions(window, window), key=entropy, reverse=True):
        symmetries = math.prod(
            map(math.factorial, [*counts, *Counter(counts).values()])
        )
        num_windows += (
            math.perm(alphabet_size, len(counts)) * math.factorial(window) // symmetries
        )
        if num_windows >= recall * alphabet_size**window:
            break
    # Allow for floating-point error in the running sums of ``window_entropies``.
    return entropy(counts) - 1e-6


SECRET_PATTERNS = (
    SecretPattern(
        "assign",
        r"(?i:(password|passwd|secret|token|api_?key))"
        r"""["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        min_length=6,
        group=2,
    ),
    SecretPattern("access", r"AKIA[A-Z0-9]{16,}"),
    SecretPattern("hex", r"[0-9a-f]{24,}"),
)

CHARACTER_CLASSES = (
    CharacterClass("entropy_hex", "0-9a-fA-F", window=20, min_entropy=3.0),
    CharacterClass("entropy_base32", "A-Z0-9", window=20, min_entropy=3.5),
    CharacterClass(
        "entropy_base36",
        "a-z0-9",
        window=20,
        min_entropy=entropy_threshold_for_recall(36, 20),
    ),
    CharacterClass(
        "entropy_base64",
        "A-Za-z0-9+/_-",
        window=20,
        min_entropy=entropy_threshold_for_recall(64, 20),
    ),
    CharacterClass("entropy_base64", "A-Za-z0-9+/_-", window=24, min_entropy=4.05),
)

# High-entropy false positives: UUIDs, labelled checksums and commit hashes, embedded media,
# documentation placeholders, sequential characters, and words or paths that contain a number.
ALLOW_LIST = (
    r"(?i:[0-9a-f]{8}(-[0-9a-f]{4}){3}-[0-9a-f]{12})",
    r"(?i:\b(sha-?(1|256|384|512)|md5|checksum|commit)[-:= ]{1,3}[a-z0-9+/=]+)",
    r";base64,[A-Za-z0-9+/=]+",
    r"(?i:(?<![\w+/=-])[\w+/=-]*?(example|placeholder|changeme|abcdefgh|01234567)[\w+/=-]*)",
    r"(?<![\w+/=-])(([A-Z]?[a-z]++|[A-Z]++)?+[0-9]{0,4}+([/_=-]|(?![\w+])))++(?![\w+/=-])",
)

_KEY_CHARACTERS = "A-Za-z0-9+/_=-"
_CONTEXT_CHARACTERS = 16
_SPAN_TYPE = pa.struct({"kind": pa.string(), "start": pa.int64(), "end": pa.int64()})


def find_secrets(
    docs: DataFrame,
    classes: Sequence[CharacterClass] = CHARACTER_CLASSES,
    allow_list: Sequence[str] = ALLOW_LIST,
) -> DataFrame:
    """Return ``doc_id`` and secret ``spans`` (``kind``, ``start``, ``end``) for each input row.

    Offsets are in code points and ``end`` is exclusive. Spans are sorted by start, then by kind
    with known patterns first. An entropy span is dropped if it is covered by an earlier kind's
    span or by an allow-list match; matches of known patterns are always reported.

    Null or empty text has no spans. Rows with null or duplicate IDs are preserved.
    No shuffle is required.
    """
    scanner = _SecretScanner(classes, allow_list)

    def scan(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            spans = [[] for _ in range(len(batch))]
            for row in np.flatnonzero(
                pc.match_substring_regex(batch["text"], scanner.any_lead)
            ):
                spans[row] = scanner.spans(batch["text"][row].as_py())
            spans_array = pa.array(spans, pa.list_(_SPAN_TYPE))
            yield pa.record_batch({"doc_id": batch["doc_id"], "spans": spans_array})

    schema = "doc_id long, spans array<struct<kind string, start long, end long>>"
    return docs.select(columns.doc_id(), columns.text()).mapInArrow(scan, schema)


def window_entropies(value: str, window: int) -> Iterator[float]:
    """Yield the Shannon entropy in bits of each window, left to right, in O(1) time per step."""
    entropy_terms = [0.0, *(count * math.log2(count) for count in range(1, window + 1))]
    counts: Counter[str] = Counter()
    total = 0.0
    for position, char_in in enumerate(value):
        if position >= window:
            char_out = value[position - window]
            counts[char_out] -= 1
            total += (
                entropy_terms[counts[char_out]] - entropy_terms[counts[char_out] + 1]
            )
        counts[char_in] += 1
        total += entropy_terms[counts[char_in]] - entropy_terms[counts[char_in] - 1]
        if position >= window - 1:
            yield math.log2(window) - total / window


class _SecretScanner:
    """Holds the compiled patterns. ``any_lead`` is a prefilter regex with no false negatives."""

    def __init__(self, classes: Sequence[CharacterClass], allow_list: Sequence[str]):
        if not classes:
            raise ValueError("classes must not be empty")
        alphabets = [_KEY_CHARACTERS, *(c.characters for c in classes)]
        char_pattern = "|".join(f"[{alphabet}]" for alphabet in alphabets)
        candidate_pattern = f"(?:{char_pattern}){{{min(c.window for c in classes)},}}"
        self.any_lead = "|".join(
            [candidate_pattern, *(rule.pattern for rule in SECRET_PATTERNS)]
        )
        self._candidate = re.compile(candidate_pattern)
        self._forms = [
            (rule, re.compile(rule.pattern, re.ASCII)) for rule in SECRET_PATTERNS
        ]
        self._classes = [
            (c, re.compile(f"[{c.characters}]{{{c.window},}}")) for c in classes
        ]
        self._allowed = [re.compile(pattern, re.ASCII) for pattern in allow_list]

    def spans(self, text: str) -> list[tuple[str, int, int]]:
        findings = [
            (rule.kind, *match.span())
            for rule, pattern in self._forms
            for match in pattern.finditer(text)
            if len(match[rule.group]) >= rule.min_length
        ]
        covered = np.zeros(len(text), bool)
        for _, start, end in findings:
            covered[start:end] = True
        for candidate in self._candidate.finditer(text):
            if _has_letters_and_digits(candidate[0]):
                findings.extend(self._random_spans(text, *candidate.span(), covered))
        return sorted(findings, key=lambda span: span[1])

    def _random_spans(
        self, text: str, scan_start: int, scan_end: int, covered: np.ndarray
    ) -> Iterator[tuple[str, int, int]]:
        for pattern in self._allowed:
            for match in pattern.finditer(
                text, max(scan_start - _CONTEXT_CHARACTERS, 0), scan_end
            ):
                covered[match.start() : match.end()] = True
        for char_class, pattern in self._classes:
            for char_run in pattern.finditer(text, scan_start, scan_end):
                for start, end in _find_high_entropy_ranges(char_run, char_class):
                    if (
                        _has_letters_and_digits(text[start:end])
                        and not covered[start:end].all()
                    ):
                        covered[start:end] = True
                        yield char_class.kind, start, end


def _has_letters_and_digits(value: str) -> bool:
    return any(map(str.isdigit, value)) and any(map(str.isalpha, value))


def _find_high_entropy_ranges(
    char_run: re.Match, char_class: CharacterClass
) -> list[list[int]]:
    """Return the merged ranges of the windows that meet the class's entropy threshold."""
    ranges: list[list[int]] = []
    entropies = window_entropies(char_run[0], char_class.window)
    for start, entropy in enumerate(entropies, char_run.start()):
        if entropy >= char_class.min_entropy:
            if not ranges or ranges[-1][1] < start:
                ranges.append([start, start])
            ranges[-1][1] = start + char_class.window
    return ranges
