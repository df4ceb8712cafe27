"""Business rules as reusable Column expressions, each defined once and evaluated in the JVM."""
