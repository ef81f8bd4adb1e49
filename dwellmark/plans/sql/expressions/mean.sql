-- $1 / $2 to two places, rounded half away from zero in integer arithmetic.
sign($1) * ((200 * abs($1)::HUGEINT + ($2)) // (2 * nullif($2, 0))) / 100::DOUBLE
