"""Minimal protobuf wire-format encoder and decoder, used to verify the production decoder independently."""

import gzip
import io
import zipfile
from collections import defaultdict
from collections.abc import Iterator


def _encode_varint(value: int) -> bytes:
    value %= 2**64
    return (
        bytes([value])
        if value < 128
        else bytes([value & 127 | 128]) + _encode_varint(value >> 7)
    )


def encode_message(*fields: tuple[int, int | str | bytes]) -> bytes:
    encoded = b""
    for field_number, value in fields:
        if isinstance(value, int):
            encoded += _encode_varint(field_number << 3) + _encode_varint(value)
        else:
            payload = value.encode() if isinstance(value, str) else value
            encoded += (
                _encode_varint(field_number << 3 | 2)
                + _encode_varint(len(payload))
                + payload
            )
    return encoded


def encode_feed_message(trip_id: str, update_ts: int, *delays: int) -> bytes:
    """Encode a feed message for a single trip, with one update for stop sequence 1 per delay."""
    stop_updates = [
        (2, encode_message((1, 1), (3, encode_message((1, delay))))) for delay in delays
    ]
    return encode_message(
        (
            2,
            encode_message(
                (1, "e"),
                (
                    3,
                    encode_message(
                        (1, encode_message((1, trip_id))), (4, update_ts), *stop_updates
                    ),
                ),
            ),
        )
    )


def _decode_fields(content: bytes) -> dict[int, list]:
    stream = io.BytesIO(content)
    fields = defaultdict(list)

    def read_exact(size: int) -> bytes:
        if len(chunk := stream.read(size)) < size:
            raise ValueError("cut off")
        return chunk

    def read_varint() -> int:
        byte = read_exact(1)[0]
        return byte if byte < 128 else byte - 128 + (read_varint() << 7)

    while stream.tell() < len(content):
        field_number, wire_type = divmod(read_varint(), 8)
        if wire_type == 0:
            fields[field_number].append((read_varint() + 2**63) % 2**64 - 2**63)
        else:
            fields[field_number].append(
                read_exact(read_varint() if wire_type == 2 else {1: 8, 5: 4}[wire_type])
            )
    return fields


def _get_field(content: bytes | None, *path: int):
    for field_number in path:
        content = (
            (_decode_fields(content)[field_number] or [None])[-1]
            if content is not None
            else None
        )
    return content.decode() if isinstance(content, bytes) else content


def _decode_stop_updates(content: bytes) -> Iterator[dict]:
    for entity_pos, entity in enumerate(_decode_fields(content)[2], start=1):
        for trip_update in _decode_fields(entity)[3]:
            trip_paths = {
                "trip_id": (1, 1),
                "start_date": (1, 3),
                "vehicle_id": (3, 1),
                "update_ts": (4,),
            }
            trip_fields = {
                name: _get_field(trip_update, *path)
                for name, path in trip_paths.items()
            }
            for stop_pos, stop_update in enumerate(
                _decode_fields(trip_update)[2], start=1
            ):
                stop_paths = {
                    "stop_sequence": (1,),
                    "stop_id": (4,),
                    "arrival_time": (2, 2),
                    "departure_time": (3, 2),
                }
                stop_paths |= {"arrival_delay": (2, 1), "departure_delay": (3, 1)}
                key_fields = {
                    "entity_pos": entity_pos,
                    "stop_pos": stop_pos,
                    "entity_id": _get_field(entity, 1),
                }
                yield key_fields | trip_fields | {
                    name: _get_field(stop_update, *path)
                    for name, path in stop_paths.items()
                }


def open_zip(content: bytes | None) -> zipfile.ZipFile | None:
    return (
        zipfile.ZipFile(io.BytesIO(content))
        if content and zipfile.is_zipfile(io.BytesIO(content))
        else None
    )


def decode_history(content: bytes | None) -> Iterator[dict]:
    """Yield all stop updates from the feed files in a history ZIP archive, skipping corrupt members."""
    archive = open_zip(content)
    for member_no, entry in enumerate(archive.infolist() if archive else [], start=1):
        if entry.filename.lower().rpartition(".")[2] in ("pb", "protobuf", "bin"):
            try:
                payload = archive.read(entry)
                updates = list(
                    _decode_stop_updates(
                        gzip.decompress(payload)
                        if payload[:2] == b"\x1f\x8b"
                        else payload
                    )
                )
            except (zipfile.BadZipFile, ValueError, KeyError):
                continue
            yield from ({"member_no": member_no, **update} for update in updates)
