"""Column expressions shared by the jobs: names, dates, search terms, JSON, ciphers."""
