"""Streaming tables that are updated as trip files arrive. Late data is never dropped."""
