"""Business rules for the three programs, as column expressions that run entirely in the JVM."""
