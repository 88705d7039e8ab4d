"""Column expressions used by every job: exact decimal means, event-time
helpers and the JSON key/payload codecs."""

from windowtide.functions.decimals import exact_mean, round_half_away
from windowtide.functions.times import (
    epoch_ms,
    from_epoch_ms,
    hour_of,
    window_starts,
    floor_to,
)
from windowtide.functions.codec import (
    decode_raw_key,
    encode_json_key,
    encode_payload,
)

__all__ = [
    "exact_mean",
    "round_half_away",
    "epoch_ms",
    "from_epoch_ms",
    "hour_of",
    "window_starts",
    "floor_to",
    "decode_raw_key",
    "encode_json_key",
    "encode_payload",
]
