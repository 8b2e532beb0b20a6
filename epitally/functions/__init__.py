"""Column expressions for dates, week calendars and measures. All of them run inside the JVM."""
