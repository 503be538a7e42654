"""Column expressions for names, codes and JSON documents. All of them run in the JVM."""
