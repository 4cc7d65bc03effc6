-- A pattern for a date and time with its offset from UTC.
'\d{4}-\d\d-\d\dT([01]\d|2[0-3]):[0-5]\d:[0-5]\d(Z|[+-](0\d|1[0-7]):[0-5]\d|[+-]18:00)'
