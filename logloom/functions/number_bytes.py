"""Binary number encodings for Protobuf and Avro. Each function takes and returns a SQL expression string.

An encoder has hundreds of operators. A SQL string is sent to Spark in one call instead of one per operator,
which matters for streaming queries that replan every micro-batch.
"""

# IEEE 754 layouts by width in bytes: (exponent bits, fraction bits).
_IEEE_754 = {4: (8, 23), 8: (11, 52)}


def varint(number: str) -> str:
    """Encode a 64-bit integer in 7-bit groups, least significant first. Negative values take ten bytes."""

    def encode_groups(remaining: str, unroll_depth: int) -> str:
        if unroll_depth:
            multi_byte = f"concat({_low_byte(f'{remaining} | 128')}, {encode_groups(f'shiftrightunsigned({remaining}, 7)', unroll_depth - 1)})"
            return f"if(shiftrightunsigned({remaining}, 7) = 0, {_low_byte(remaining)}, {multi_byte})"
        shifted_values = f"transform(sequence(0, length(bin({remaining})) - 1, 7), bits -> shiftrightunsigned({remaining}, bits))"
        encoded_byte = _low_byte(
            "if(shiftrightunsigned(tail, 7) = 0, tail, tail | 128)"
        )
        return f"aggregate({shifted_values}, X'', (done, tail) -> concat(done, {encoded_byte}))"

    # Most numbers and nearly all lengths fit in three bytes, so unroll those for codegen and loop over the rest.
    return encode_groups(f"bigint({number})", unroll_depth=3)


def zigzag(number: str) -> str:
    """Map 0, -1, 1, -2, ... to 0, 1, 2, 3, ..., so that small negative numbers encode as short varints."""
    return f"(shiftleft(bigint({number}), 1) ^ shiftright(bigint({number}), 63))"


def little_endian_float(value: str, width: int) -> str:
    """Encode a nonzero FLOAT (``width`` 4) or DOUBLE (``width`` 8) as little-endian IEEE 754 bytes."""
    exponent_bits, fraction_bits = _IEEE_754[width]
    bias = 2 ** (exponent_bits - 1) - 1
    infinity = (2**exponent_bits - 1) << fraction_bits
    quiet_nan = infinity | 1 << (fraction_bits - 1)

    # log2 is inexact, so use it only to find the nearest power of two, then correct the exponent with a comparison.
    abs_value = f"abs(double({value}))"
    nearest_exponent = f"floor(log2({abs_value}) + 0.5D)"
    exponent = f"greatest({nearest_exponent} - int({abs_value} < pow(2, {nearest_exponent})), {1 - bias})"
    # The significand keeps its leading 1, which carries into the exponent field; subnormal numbers have none.
    significand = f"bigint({abs_value} / pow(2, {exponent}) * pow(2, {fraction_bits}))"
    finite = f"shiftleft({exponent} + {bias - 1}, {fraction_bits}) + {significand}"
    magnitude = f"if(isnan({abs_value}), {quiet_nan}L, if({abs_value} = double('Infinity'), {infinity}L, {finite}))"
    hex_digits = f"lpad(hex({magnitude} | shiftleft(bigint({value} < 0), {8 * width - 1})), {2 * width}, '0')"
    reversed_groups = "".join(f"${group}" for group in range(width, 0, -1))
    return (
        f"unhex(regexp_replace({hex_digits}, '{'(..)' * width}', '{reversed_groups}'))"
    )


def _low_byte(number: str) -> str:
    return f"unhex(hex(({number}) & 255))"
