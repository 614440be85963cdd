"""Locate the members of a ZIP or ZIP64 file with a few range reads (see PKWARE's APPNOTE)."""

import struct
import zlib
from collections.abc import Iterable, Iterator
from typing import NamedTuple

import pyarrow as pa

STORED, DEFLATED = 0, 8
RAW_DEFLATE = -zlib.MAX_WBITS
GZIP = 16 + zlib.MAX_WBITS

# ZIP record types as (signature, layout) pairs. The layouts skip unused fields.
_EOCD = b"PK\x05\x06", struct.Struct("<4xH4xHIIH")
_ZIP64_EOCD_LOCATOR = b"PK\x06\x07", struct.Struct("<8xQI")
_ZIP64_EOCD = b"PK\x06\x06", struct.Struct("<32xQQQ")
_CENTRAL_DIRECTORY_HEADER = b"PK\x01\x02", struct.Struct("<8xHH8xIIHHH8xI")
_LOCAL_HEADER = b"PK\x03\x04", struct.Struct("<26xHH")
_ZIP64_FIELD = 1
_OVERFLOW = 0xFFFFFFFF
_MAX_COMMENT = 0xFFFF

_CHUNK_BYTES = 2**20


class DamagedArchiveError(ValueError):
    """A package or record is truncated, inconsistent, or in a format that can't be read in place."""


class ZipMember(NamedTuple):
    name: str
    method: int
    packed_size: int
    header_offset: int


def iter_members(file: pa.NativeFile) -> Iterator[ZipMember]:
    """Yield the entries of the central directory."""
    count, size, offset = _locate_central_directory(file)
    directory, pos = file.read_at(size, offset), 0
    for _ in range(count):
        flags, method, packed_size, file_size, *lengths, header_offset = _unpack(
            _CENTRAL_DIRECTORY_HEADER, directory, pos
        )
        name_start = pos + _CENTRAL_DIRECTORY_HEADER[1].size
        extra_start = name_start + lengths[0]
        zip64_values = _parse_zip64_extra(
            directory[extra_start : extra_start + lengths[1]]
        )
        _, packed_size, header_offset = (
            next(zip64_values, n) if n == _OVERFLOW else n
            for n in (file_size, packed_size, header_offset)
        )
        if flags & 1:
            raise DamagedArchiveError("encrypted members can't be read")
        name = directory[name_start:extra_start].decode(
            "utf-8" if flags & 0x800 else "cp437"
        )
        yield ZipMember(name, method, packed_size, header_offset)
        pos = name_start + sum(lengths)


def read_data_offset(file: pa.NativeFile, member: ZipMember) -> int:
    """Return the offset of a member's data.

    Reads the local header, as its length can differ from that of the central directory entry.
    """
    size = _LOCAL_HEADER[1].size
    lengths = _unpack(_LOCAL_HEADER, file.read_at(size, member.header_offset))
    return member.header_offset + size + sum(lengths)


def iter_member_chunks(file: pa.NativeFile, member: ZipMember) -> Iterator[bytes]:
    """Iterate over the contents of a stored or deflated member in chunks of bounded size."""
    if member.method not in (STORED, DEFLATED):
        raise DamagedArchiveError(
            f"{member.name} has the unknown compression {member.method}"
        )
    start = read_data_offset(file, member)
    end = start + member.packed_size
    chunk_offsets = range(start, end, _CHUNK_BYTES)
    chunks = (
        file.read_at(min(_CHUNK_BYTES, end - offset), offset)
        for offset in chunk_offsets
    )
    return inflate(chunks, RAW_DEFLATE) if member.method == DEFLATED else chunks


def inflate(chunks: Iterable[bytes], wbits: int) -> Iterator[bytes]:
    """Decompress one or more concatenated streams in chunks of bounded size."""
    decompressor = None
    for chunk in chunks:
        while chunk:
            decompressor = (
                zlib.decompressobj(wbits)
                if decompressor is None or decompressor.eof
                else decompressor
            )
            yield decompressor.decompress(chunk, _CHUNK_BYTES)
            chunk = (
                decompressor.unused_data
                if decompressor.eof
                else decompressor.unconsumed_tail
            )
    if decompressor and not decompressor.eof:
        yield decompressor.flush()
        if not decompressor.eof:
            raise DamagedArchiveError("compressed data is cut off")


def _locate_central_directory(file: pa.NativeFile) -> tuple[int, int, int]:
    """Return the central directory's entry count, size and offset."""
    eocd_size = _EOCD[1].size
    locator_size = _ZIP64_EOCD_LOCATOR[1].size
    tail_size = min(file.size(), locator_size + eocd_size + _MAX_COMMENT)
    tail = file.read_at(tail_size, file.size() - tail_size)
    # The signature may also occur in the comment. The real EOCD record's comment ends at EOF.
    pos = tail.rfind(_EOCD[0], 0, max(len(tail) - eocd_size + 4, 0))
    while pos >= 0 and pos + eocd_size + _unpack(_EOCD, tail, pos)[-1] != len(tail):
        pos = tail.rfind(_EOCD[0], 0, pos)
    if pos < 0:
        raise DamagedArchiveError("no end of a ZIP directory was found")

    disk_number, *directory, _ = _unpack(_EOCD, tail, pos)
    if pos >= locator_size and tail.startswith(
        _ZIP64_EOCD_LOCATOR[0], pos - locator_size
    ):
        offset, num_disks = _unpack(_ZIP64_EOCD_LOCATOR, tail, pos - locator_size)
        disk_number = max(num_disks - 1, 0)
        directory = _unpack(_ZIP64_EOCD, file.read_at(_ZIP64_EOCD[1].size, offset))
    if disk_number or directory[1] + directory[2] > file.size():
        raise DamagedArchiveError("the ZIP directory lies outside this file")
    return tuple(directory)


def _parse_zip64_extra(extra: bytes) -> Iterator[int]:
    """Yield the 64-bit values of an entry's overflowed size and offset fields, in order."""
    while len(extra) >= 4:
        header_id, size = struct.unpack_from("<HH", extra)
        if header_id == _ZIP64_FIELD:
            yield from struct.unpack_from(f"<{size // 8}Q", extra, 4)
        extra = extra[4 + size :]


def _unpack(
    record_type: tuple[bytes, struct.Struct], data: bytes, offset: int = 0
) -> tuple:
    signature, layout = record_type
    if not data.startswith(signature, offset) or len(data) < offset + layout.size:
        raise DamagedArchiveError(f"a ZIP record {signature!r} is missing")
    return layout.unpack_from(data, offset)
