SELECT * FROM ${fifo_ledger_events}
