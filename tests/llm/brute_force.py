"""Brute-force, single-machine reference implementations of the corpus operators."""

import re
from collections import Counter, defaultdict
from collections.abc import Sequence
from itertools import combinations

from tests.llm.corpora import positions_to_spans

NO_ID = 2**63 - 1


def rank(doc_id: int | None) -> int:
    """Return the sort key for a document id, with nulls last."""
    return NO_ID if doc_id is None else doc_id


def words(text: str | None) -> list[str]:
    """Tokenize the text on ASCII whitespace."""
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def lower(text: str | None) -> str:
    """Lowercase ASCII letters only."""
    return (text or "").encode().lower().decode()


def compute_quality_metrics(text: str | None) -> tuple[int, int, int, int, int]:
    """Count words, word characters, symbols, duplicate lines and words in repeated 8-grams."""
    tokens = words(text)
    lines = [line for line in (text or "").split("\n") if words(line)]
    ngrams = [tuple(tokens[i : i + 8]) for i in range(len(tokens) - 7)]
    counts = Counter(ngrams)
    repeated = {
        i + k for i, ngram in enumerate(ngrams) if counts[ngram] > 1 for k in range(8)
    }
    n_symbols = sum(char in "#*$%&|<>" for char in text or "")
    return (
        len(tokens),
        len("".join(tokens)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated),
    )


def find_basic_pii(text: str | None) -> list[tuple[str, int, int]]:
    """Find emails, IP addresses, card and phone numbers with simple regexes, sorted by offset."""

    def extract_digits(match: str) -> list[int]:
        return [int(digit) for digit in re.findall("[0-9]", match)]

    def is_valid_card(match: str) -> bool:
        luhn_terms = (
            sum(divmod(d * (1 + i % 2), 10))
            for i, d in enumerate(extract_digits(match)[::-1])
        )
        return 12 <= len(extract_digits(match)) <= 19 and sum(luhn_terms) % 10 == 0

    detectors = {
        "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
        "ip": (
            r"[0-9]+(\.[0-9]+){3}",
            lambda m: all(int(octet) <= 255 for octet in m.split(".")),
        ),
        "card": (r"[0-9]([ -]?[0-9])+", is_valid_card),
        "phone": (
            r"\+[0-9][ ().0-9-]+[0-9]",
            lambda m: 9 <= len(extract_digits(m)) <= 15,
        ),
    }
    findings = [
        (kind, *match.span())
        for kind, (pattern, is_valid) in detectors.items()
        for match in re.finditer(pattern, text or "")
        if is_valid(match[0])
    ]
    return sorted(findings, key=lambda finding: finding[1])


def find_repeated_spans(rows: Sequence[tuple], min_length: int = 50) -> list[tuple]:
    """Return each row's id, byte size, spans seen in an earlier document and remaining bytes."""
    encoded_docs = [(doc_id, (text or "").encode()) for doc_id, text, *_ in rows]
    first_seen = {}
    for doc_id, data in sorted(encoded_docs, key=lambda row: rank(row[0])):
        for i in range(len(data) - min_length + 1):
            first_seen.setdefault(data[i : i + min_length], rank(doc_id))
    results = []
    for doc_id, data in encoded_docs:
        starts = range(len(data) - min_length + 1)
        repeat_starts = [
            i for i in starts if first_seen[data[i : i + min_length]] < rank(doc_id)
        ]
        removed = {
            i
            for start, end in positions_to_spans(repeat_starts)
            for i in range(start, end + min_length - 1)
        }
        remaining = bytes(byte for i, byte in enumerate(data) if i not in removed)
        results.append((doc_id, len(data), positions_to_spans(removed), remaining))
    return results


def contamination(
    rows: Sequence[tuple], items: Sequence[tuple], ngram_size: int = 10
) -> list[tuple]:
    """Return each row's id, word count, contaminated word count, matched item ids and spans."""
    word_pattern = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
    ngram_index = defaultdict(set)
    for item_id, text in items:
        tokens = word_pattern.findall(lower(text))
        for i in range(max(len(tokens) - ngram_size + 1, 1) if tokens else 0):
            ngram_index[tuple(tokens[i : i + ngram_size])].add(
                "" if item_id is None else str(item_id)
            )
    ngram_lengths = {len(ngram) for ngram in ngram_index}
    results = []
    for doc_id, text, *_ in rows:
        matches = list(word_pattern.finditer(lower(text)))
        tokens = tuple(match[0] for match in matches)
        windows = [
            (i, i + n) for n in ngram_lengths for i in range(len(tokens) - n + 1)
        ]
        hits = [(i, j) for i, j in windows if tokens[i:j] in ngram_index]
        item_ids = tuple(
            sorted({item_id for i, j in hits for item_id in ngram_index[tokens[i:j]]})
        )
        n_hit = len({k for i, j in hits for k in range(i, j)})
        spans = positions_to_spans(
            k for i, j in hits for k in range(matches[i].start(), matches[j - 1].end())
        )
        results.append((doc_id, len(tokens), n_hit, item_ids, spans))
    return results


def shingles(text: str | None, ngram_size: int) -> frozenset:
    """Return the distinct word n-grams. Fewer than ``ngram_size`` words form a single shingle."""
    tokens = words(lower(text))
    n_shingles = max(len(tokens) - ngram_size + 1, 1) if tokens else 0
    return frozenset(tuple(tokens[i : i + ngram_size]) for i in range(n_shingles))


def find_connected_components(
    shingle_sets: Sequence[frozenset], threshold_pct: int = 80
) -> list[set[int]]:
    """Return the indexes in each set's connected component, linking sets by Jaccard similarity."""
    components = [{index} for index in range(len(shingle_sets))]
    for (i, left), (j, right) in combinations(enumerate(shingle_sets), 2):
        overlap = len(left & right)
        is_similar = overlap and 100 * overlap >= threshold_pct * (
            len(left) + len(right) - overlap
        )
        if is_similar and components[i] is not components[j]:
            components[i] |= components[j]
            for member in components[j]:
                components[member] = components[i]
    return components


def near_duplicates(rows: Sequence[tuple], ngram_size: int) -> list[tuple]:
    """Return each row's id, shingle count and the smallest id in its connected component."""
    shingle_sets = [shingles(row[1], ngram_size) for row in rows]
    return [
        (
            row[0],
            len(shingle_set),
            min((rows[member][0] for member in component), key=rank),
        )
        for row, shingle_set, component in zip(
            rows, shingle_sets, find_connected_components(shingle_sets)
        )
    ]


def split_paragraphs(text: str | None, min_words: int) -> list[str]:
    """Split text into paragraphs of at least ``min_words`` words and the segments between them."""
    segments = re.findall(r"[^\n]*\n|[^\n]+", text or "")
    for pattern in ("s+", "s( *s)*"):
        word_counts = [len(words(segment)) for segment in segments]
        tags = "".join(
            "L" if count >= min_words else "s" if count else " "
            for count in word_counts
        )
        segments = [
            "".join(segments[slice(*match.span())])
            for match in re.finditer(f"{pattern}|.", tags)
        ]
    return segments


def deduplicate_paragraphs(rows: Sequence[tuple], min_words: int) -> list[tuple]:
    """Return each row's id and text, removing near-duplicates of earlier documents' paragraphs."""
    split_docs = [
        (doc_id, text, split_paragraphs(text, min_words)) for doc_id, text in rows
    ]
    ranked_parts = {
        (rank(doc_id), part) for doc_id, _, parts in split_docs for part in parts
    }
    paragraphs = sorted(
        entry for entry in ranked_parts if len(words(entry[1])) >= min_words
    )
    components = find_connected_components(
        [shingles(part, 5) for _, part in paragraphs]
    )
    duplicates = {
        entry
        for entry, component in zip(paragraphs, components)
        if entry[0] > paragraphs[min(component)][0]
    }
    return [
        (
            doc_id,
            text
            and "".join(
                part for part in parts if (rank(doc_id), part) not in duplicates
            ),
        )
        for doc_id, text, parts in split_docs
    ]
