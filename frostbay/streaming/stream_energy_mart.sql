SELECT * FROM ${mart_energy_overview}
