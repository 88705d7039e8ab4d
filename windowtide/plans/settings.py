"""Default settings of the three result contracts (milliseconds)."""

WINDOW_SIZE_MS = 3_000
WINDOW_STEP_MS = 1_000
PANE_MS = 1_000
WATERMARK_DELAY_MS = 10_000
GRACE_MS = 3_000
OUT_OF_ORDER_BOUND_MS = 5_000
ALLOWED_LATENESS_MS = 1_000
WATERMARK_TICK_MS = 100
PARTITION_IDLE_MS = 3_000
TARGET_PARTITIONS = 3
