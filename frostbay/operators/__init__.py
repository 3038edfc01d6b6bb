"""DataFrame operators that Spark lacks, designed so no task processes a key's full history."""
