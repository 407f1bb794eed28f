"""Pure, native column expressions that trigger no Spark actions."""
