"""Default parameters for the built-in queries. Each can be overridden by a query argument."""

from datetime import date

# Reference date used as "today". The library never reads the system clock.
AS_OF = date(2021, 6, 30)

# Default manufacturer for single-manufacturer queries.
MANUFACTURER = "Zenthavo Micro"
