"""Column expressions for itineraries: strings with one character per city, in visiting order."""

import string

from pyspark.sql import Column
from pyspark.sql import functions as F

# City names in index order: A-Z are 0-25 and 0-9 are 26-35.
ALPHABET = string.ascii_uppercase + string.digits


def is_valid(itinerary: str, alphabet: str = ALPHABET) -> Column:
    """Check that the itinerary contains every city exactly once and no other characters."""
    contains_all_sql = " AND ".join(
        f"contains({itinerary}, char({ord(city)}))" for city in alphabet
    )
    return F.expr(
        f"coalesce(octet_length({itinerary}) = {len(alphabet)} AND {contains_all_sql}, false)"
    )


def validate_itinerary(itinerary: str, alphabet: str = ALPHABET) -> Column:
    """Return `ok`, or the first validation error that applies: `bad_length`, `bad_city` or `repeated_city`."""
    return (
        F.when(is_valid(itinerary, alphabet), "ok")
        .when(~F.length(itinerary).eqNullSafe(len(alphabet)), "bad_length")
        .when(F.translate(itinerary, alphabet, "") != "", "bad_city")
        .otherwise("repeated_city")
    )


def city_index(name: Column, alphabet: str = ALPHABET) -> Column:
    return F.instr(F.lit(alphabet), name) - 1


def encode(itinerary: Column | str, alphabet: str = ALPHABET) -> Column:
    """Convert an itinerary to an array of city indices."""
    return F.transform(F.split(itinerary, ""), lambda name: city_index(name, alphabet))


def decode(tour: Column | str, alphabet: str = ALPHABET) -> Column:
    """Convert an array of city indices to an itinerary; the inverse of `encode`."""
    return F.array_join(
        F.transform(tour, lambda index: F.substr(F.lit(alphabet), index + 1, F.lit(1))),
        "",
    )


def encode_itinerary(itinerary: Column | str, alphabet: str = ALPHABET) -> Column:
    """Encode a valid itinerary as bytes, using six bits per city if the alphabet is alphanumeric."""
    if not alphabet.isalnum():
        return F.encode(itinerary, "utf-8")
    return F.unbase64(F.concat(itinerary, F.lit("A" * (-len(alphabet) % 4))))


def decode_itinerary(encoded: Column | str, alphabet: str = ALPHABET) -> Column:
    """Decode bytes to an itinerary; the inverse of `encode_itinerary`."""
    return (
        F.substring(F.base64(encoded), 1, len(alphabet))
        if alphabet.isalnum()
        else F.decode(encoded, "utf-8")
    )


def complement_itinerary(itinerary: Column | str, alphabet: str = ALPHABET) -> Column:
    """Replace the i-th city of the alphabet with the i-th city of the reversed alphabet."""
    return F.translate(itinerary, alphabet, alphabet[::-1])


def swap_cities(
    itinerary: Column | str, first_pos: Column, second_pos: Column
) -> Column:
    """Swap the cities at two zero-based positions."""
    first_city, second_city = (
        F.substr(itinerary, position + 1, F.lit(1))
        for position in (first_pos, second_pos)
    )
    return F.overlay(
        F.overlay(itinerary, second_city, first_pos + 1), first_city, second_pos + 1
    )
