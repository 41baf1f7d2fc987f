"""Column functions for three-phase grid readings and fault classes."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from wattsight.functions.text import nan_to_null

# The eight measures of a reading, in the input order of the fault classifier.
MEASURES = (
    "voltage_R",
    "voltage_Y",
    "voltage_B",
    "current_R",
    "current_Y",
    "current_B",
    "neutral_current",
    "frequency",
)

# Fault classes: 0 normal, 1 line-to-ground, 2 line-to-line, 3 three-phase.
FAULT_CLASSES = (0, 1, 2, 3)

# Status message per fault class, as shown to operators.
FAULT_MESSAGES = {
    0: "✅ Normal Condition",
    1: "⚠️ Line-to-Ground (LG) Fault Detected!",
    2: "⚠️ Line-to-Line (LL) Fault Detected!",
    3: "⚠️ Three-Phase (LLLG) Fault Detected!",
}

# Threshold rule bounds: a sagged phase is below SAG_VOLTS, a healthy one above HEALTHY_VOLTS.
SAG_VOLTS = 50.0
HEALTHY_VOLTS = 210.0

# Observation bounds of every measure of a valid reading.
OBSERVATION_LOW = 0.0
OBSERVATION_HIGH = 300.0


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def computed_neutral(r: Column | str = "current_R", y: Column | str = "current_Y", b: Column | str = "current_B") -> Column:
    """Neutral current as the signed scalar sum ``abs(R - Y + B) / 3`` of the phase currents."""
    return F.abs(_col(r) - _col(y) + _col(b)) / F.lit(3.0)


def filled_neutral(reported: Column | str = "neutral_current") -> Column:
    """The reported neutral current, or the computed one when it is NULL."""
    return F.coalesce(_col(reported), computed_neutral())


def is_missing(c: Column | str) -> Column:
    """True for NULL or NaN."""
    c = _col(c)
    return c.isNull() | F.isnan(c)


def all_present(cols) -> Column:
    """True when none of ``cols`` is NULL or NaN."""
    out = F.lit(True)
    for c in cols:
        out = out & ~is_missing(c)
    return out


def rule_fault_label(r: Column | str = "voltage_R", y: Column | str = "voltage_Y", b: Column | str = "voltage_B",
                     sag: float = SAG_VOLTS, healthy: float = HEALTHY_VOLTS) -> Column:
    """Threshold-rule fault class from the three phase voltages.

    First match wins and all bounds are strict: R sagged with Y and B healthy
    is 1; R and Y sagged with B healthy is 2; all three sagged is 3; anything
    else is 0. A NULL or NaN voltage makes every comparison with it false, so
    only faults that include phase R are seen.
    """
    rv, yv, bv = nan_to_null(r), nan_to_null(y), nan_to_null(b)
    low = lambda v: F.coalesce(v < F.lit(sag), F.lit(False))
    high = lambda v: F.coalesce(v > F.lit(healthy), F.lit(False))
    return (
        F.when(low(rv) & high(yv) & high(bv), F.lit(1))
        .when(low(rv) & low(yv) & high(bv), F.lit(2))
        .when(low(rv) & low(yv) & low(bv), F.lit(3))
        .otherwise(F.lit(0))
        .cast("int")
    )


def argmax_class(probabilities: Column | str) -> Column:
    """0-based index of the largest entry of an array; the first maximum wins."""
    p = _col(probabilities)
    return (F.array_position(p, F.array_max(p)) - F.lit(1)).cast("int")


def fault_message(fault_type: Column | str, messages: dict[int, str] | None = None) -> Column:
    """Status message of a fault class; the wording is a parameter."""
    messages = FAULT_MESSAGES if messages is None else messages
    pairs = []
    for k in sorted(messages):
        pairs += [F.lit(k), F.lit(messages[k])]
    return F.element_at(F.create_map(*pairs), _col(fault_type).cast("int"))


def detection_reward(predicted: Column | str, expected: Column | str) -> Column:
    """+1.0 when the predicted class equals the expected one, else -1.0 (NULL counts as a miss)."""
    return F.when(_col(predicted) == _col(expected), F.lit(1.0)).otherwise(F.lit(-1.0))


def one_hot_label(label: Column | str, width: int = 4) -> Column:
    """Fixed-width one-hot vector of an integer class; a label outside [0, width) fails the job."""
    c = _col(label)
    bad = c.isNull() | (c < 0) | (c >= width)
    vector = F.array(*[F.when(c == i, F.lit(1.0)).otherwise(F.lit(0.0)) for i in range(width)])
    message = F.concat(F.lit(f"class label outside 0-{width - 1}: "), c.cast("string"))
    return F.when(bad, F.raise_error(message).cast("array<double>")).otherwise(vector)


def reading_vector(cols=MEASURES) -> Column:
    """The measures as an array in input order; NULL when any entry is NULL or NaN."""
    return F.when(all_present(cols), F.array(*[_col(c) for c in cols]))
