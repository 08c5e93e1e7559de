"""Column expressions shared by the jobs: text, time and editor rules."""
