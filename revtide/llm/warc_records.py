"""Serialize WARC records (ISO 28500) and recover valid records from corrupt archives."""

import base64
import hashlib
import re
import zlib
from collections.abc import Iterable, Iterator, Sequence
from itertools import takewhile

BLANK_LINE = b"\r\n\r\n"
GZIP_MAGIC = b"\x1f\x8b\x08"

_GZIP_WBITS = 31
_HEADER_END = re.compile(BLANK_LINE)
_VERSION_LINE_BYTES = 10
_VERSION_LINE = re.compile(rb"WARC/1\.[01]\r\n")
_MEMBER_OR_VERSION_LINE = re.compile(GZIP_MAGIC + b"|" + _VERSION_LINE.pattern)
_FIELD = re.compile(r"([!-9;-~]+):([^\x00-\x08\x0a-\x1f]*)")

# Each of these fields must appear exactly once per record.
_REQUIRED_FIELDS = ("warc-type", "warc-record-id", "warc-date", "content-length")
_SUPPORTED_DIGESTS = ("md5", "sha1", "sha256", "sha512")


class CorruptRecordError(Exception):
    """Raised when bytes fail validation. The message names the check, and ``rescued`` holds any recovered records."""

    def __init__(self, problem: str, rescued: Sequence[dict] = ()):
        super().__init__(problem)
        self.rescued = rescued


class ArchiveBuffer:
    """A sliding buffer over the first ``size`` bytes of a chunk stream, fetched lazily and discarded once released."""

    def __init__(self, chunks: Iterable[bytes], size: int):
        self.size = size
        self._pieces = iter(chunks)
        self._held = next(self._pieces, b"")[:size]
        self._start = 0
        self._needed_from = 0

    def read(self, start: int, length: int) -> bytes:
        """Read up to ``length`` bytes from ``start``. An offset past EOF, e.g. from a bad length, fetches nothing."""
        if start < self.size and start + length > self._start + len(self._held):
            self._fetch(start + length)
        return self._held[start - self._start : start - self._start + length]

    def release(self, offset: int) -> None:
        """Allow the bytes before ``offset`` to be discarded. The caller must not read them again."""
        self._needed_from = offset

    def find(self, pattern: re.Pattern, start: int, release: bool = False) -> int:
        """Return the offset of the next match of ``pattern``, or ``size`` if there is none.

        Matches must be no longer than a version line. If ``release`` is set, the skipped bytes may be discarded.
        """
        while not (match := pattern.search(self._held, start - self._start)):
            end = self._start + len(self._held)
            start = max(start, end - _VERSION_LINE_BYTES)
            if release:
                self.release(start)
            if not self.read(end, 1):
                return self.size
        return self._start + match.start()

    def _fetch(self, target_end: int) -> None:
        parts = [self._held[self._needed_from - self._start :]]
        end = self._start + len(self._held)
        while (
            end < min(target_end, self.size)
            and (chunk := next(self._pieces, None)) is not None
        ):
            parts.append(chunk[: self.size - end])
            end += len(chunk)
        self._held, self._start = b"".join(parts), self._needed_from


def format_labelled_digest(sha1: bytes) -> str:
    return f"sha1:{base64.b32encode(sha1).decode()}"


def serialize_record(fields: dict[str, str], block: bytes) -> bytes:
    """Serialize a WARC record, adding the block's digest and length to the given header fields."""
    fields = fields | {
        "WARC-Block-Digest": format_labelled_digest(hashlib.sha1(block).digest()),
        "Content-Length": len(block),
    }
    header = "\r\n".join(
        ["WARC/1.1", *(f"{name}: {value}" for name, value in fields.items())]
    )
    return b"".join([header.encode(), BLANK_LINE, block, BLANK_LINE])


def gzip_member(content: bytes, level: int = 4) -> bytes:
    return zlib.compress(content, level, _GZIP_WBITS)


def salvage_records(
    archive: ArchiveBuffer | bytes, in_member: bool = False
) -> Iterator[dict]:
    """Yield an archive's valid records and corrupt byte ranges in order, each with its ``offset`` and ``length``.

    A record has ``fields`` and a ``block``, and a corrupt range has the first ``problem`` found in it. After a failed
    check, parsing resumes at the next valid gzip member or version line. Entries inside a gzip member report that
    member's offset and length. In a corrupt multi-record member, the records before the corruption are recovered and
    reported with length 0.
    """
    resync_pattern = _VERSION_LINE if in_member else _MEMBER_OR_VERSION_LINE
    archive = (
        ArchiveBuffer([archive], len(archive))
        if isinstance(archive, bytes)
        else archive
    )
    offset, corrupt_range = 0, None
    while offset < archive.size:
        archive.release(offset)
        read_fn = (
            _read_member
            if not in_member and archive.read(offset, len(GZIP_MAGIC)) == GZIP_MAGIC
            else _read_record
        )
        try:
            entries, end = read_fn(archive, offset)
        except CorruptRecordError as error:
            corrupt_range = corrupt_range or {"offset": offset, "problem": str(error)}
            yield from (
                entry | {"offset": corrupt_range["offset"], "length": 0}
                for entry in error.rescued
            )
            offset = archive.find(resync_pattern, offset + 1, release=True)
            continue
        if corrupt_range:
            yield corrupt_range | {"length": offset - corrupt_range["offset"]}
        for entry in entries:
            yield entry | {"offset": offset, "length": end - offset}
        offset, corrupt_range = end, None
    if corrupt_range:
        yield corrupt_range | {"length": offset - corrupt_range["offset"]}


def digest_to_hex(labelled_digest: str) -> str | None:
    """Convert a hex or Base32 digest field to lowercase hex. Return None for any other format."""
    algorithm, _, value = labelled_digest.lower().partition(":")
    if algorithm not in _SUPPORTED_DIGESTS:
        return None
    value = value.rstrip("=")
    if len(value) == 2 * hashlib.new(algorithm).digest_size:
        return value
    try:
        return base64.b32decode(value + "=" * (-len(value) % 8), casefold=True).hex()
    except ValueError:
        return None


def _read_member(archive: ArchiveBuffer, at: int) -> tuple[Iterator[dict], int]:
    decompressor = zlib.decompressobj(_GZIP_WBITS)
    parts = []
    while not decompressor.eof:
        compressed = archive.read(at, 16384)
        if not compressed:
            raise CorruptRecordError(
                "truncated gzip member", _recover_leading_records(parts)
            )
        try:
            parts.append(decompressor.decompress(compressed))
        except zlib.error:
            raise CorruptRecordError(
                "corrupt gzip member", _recover_leading_records(parts)
            ) from None
        at += len(compressed)
    content = b"".join(parts)
    if content and not _VERSION_LINE.search(content):
        raise CorruptRecordError("gzip member without a record")
    return salvage_records(content, in_member=True), at - len(decompressor.unused_data)


def _recover_leading_records(parts: list[bytes]) -> list[dict]:
    """Return the valid records at the start of a corrupt gzip member. The last entry is unreliable and is dropped."""
    entries = list(salvage_records(b"".join(parts), in_member=True))[:-1]
    return list(
        takewhile(lambda entry: "warc-block-digest" in entry.get("fields", ()), entries)
    )


def _read_record(archive: ArchiveBuffer, at: int) -> tuple[list[dict], int]:
    if not _VERSION_LINE.match(archive.read(at, _VERSION_LINE_BYTES)):
        raise CorruptRecordError("no version line")
    header_end = archive.find(_HEADER_END, at)
    if header_end == archive.size:
        raise CorruptRecordError("truncated header")
    fields = _parse_fields(
        archive.read(at, header_end - at)[_VERSION_LINE_BYTES:].decode(
            "utf-8", "replace"
        )
    )
    start = header_end + len(BLANK_LINE)
    end = start + int(fields["content-length"])
    if archive.read(end, len(BLANK_LINE)) != BLANK_LINE:
        raise CorruptRecordError("wrong content length")
    block = archive.read(start, end - start)
    digest = fields.get("warc-block-digest", "")
    algorithm = digest.lower().partition(":")[0]
    if algorithm in _SUPPORTED_DIGESTS and hashlib.new(
        algorithm, block
    ).hexdigest() != digest_to_hex(digest):
        raise CorruptRecordError("wrong block digest")
    return [{"fields": fields, "block": block}], end + len(BLANK_LINE)


def _parse_fields(header: str) -> dict[str, str]:
    """Parse header fields into a dict keyed by lowercase name.

    Duplicate required fields are rejected, since they indicate a truncated header running into the next one.
    """
    matches = [
        _FIELD.fullmatch(line)
        for line in re.sub(r"\r\n[ \t]+", " ", header).split("\r\n")
    ]
    names = [match and match[1].lower() for match in matches]
    fields = {
        name: match[2].strip(" \t") for name, match in zip(names, matches) if match
    }
    is_well_formed = all(matches) and all(
        names.count(name) == 1 for name in _REQUIRED_FIELDS
    )
    if not is_well_formed or not re.fullmatch("[0-9]{1,18}", fields["content-length"]):
        raise CorruptRecordError("malformed header")
    return fields
