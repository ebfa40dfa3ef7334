"""Column expressions for cell casting, hashed keys, date parts and arithmetic."""
