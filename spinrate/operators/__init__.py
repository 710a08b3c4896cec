"""DataFrame -> DataFrame building blocks of the rollover, scoring and fact maintenance."""
