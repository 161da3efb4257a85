"""Generic DataFrame -> DataFrame operators shared by the domain jobs."""
