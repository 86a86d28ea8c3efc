"""Field layout of the wearable sensor logs and the target activity codes."""

UNITS = ("hand", "chest", "ankle")

# Channels recorded by each sensor unit, in log order.
_UNIT_CHANNELS = (
    "temp",
    *(
        f"{sensor}_{axis}"
        for sensor in ("acc16", "acc6", "gyro", "mag")
        for axis in "xyz"
    ),
    *(f"orient_{component}" for component in (1, 2, 3, 4)),
)

CHANNELS = (
    "heart_rate",
    *(f"{unit}_{channel}" for unit in UNITS for channel in _UNIT_CHANNELS),
)

# The 54 fields of a log line.
FIELDS = ("elapsed", "activity", *CHANNELS)

# The 31 classifier features: all channels except the second accelerometer and the orientation.
FEATURES = tuple(
    name for name in CHANNELS if "_acc6_" not in name and "_orient_" not in name
)

# Target activity codes. A code's index in this tuple is its class label.
ACTIVITIES = (1, 2, 3, 4, 5, 6, 7, 9, 10, 11, 12, 13, 16, 17, 18, 19, 20, 24)
