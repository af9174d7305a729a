WITH {{_reviewed}}
SELECT * FROM rv
