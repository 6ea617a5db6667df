"""Row-level column expressions that run entirely in the JVM."""
