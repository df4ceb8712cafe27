"""Jobs that derive and repair warehouse tables: calendar, pay history, snapshots and exits."""
