-- $1 / $2 to four places, rounded in integer arithmetic.
(20000 * ($1)::HUGEINT + ($2)) // (2 * nullif($2, 0)) / 10000::DOUBLE
