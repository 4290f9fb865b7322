"""Column expressions. Everything here runs in the JVM and starts no job."""
