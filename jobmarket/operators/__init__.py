"""Generic DataFrame operators that Spark lacks, or whose naive form runs a group in one task."""
