"""Output writers. All use Spark's commit protocol, so a lost executor leaves no partial files."""
