SELECT * FROM ${telemetry_per_second} WHERE second(datetime) IN (0, 10, 20, 30, 40, 50)
