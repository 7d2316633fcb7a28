"""Streaming refreshes driven by arriving rentals and payments."""

from rentalens.streaming.rentals import (
    lifecycle_stream,
    payment_stream,
    rental_payments_stream,
    rental_stream,
    store_value_stream,
    top_films_stream,
)

__all__ = ["lifecycle_stream", "payment_stream", "rental_payments_stream", "rental_stream",
           "store_value_stream", "top_films_stream"]
