SELECT * REPLACE (revenue::DOUBLE AS revenue) FROM exact_dated
