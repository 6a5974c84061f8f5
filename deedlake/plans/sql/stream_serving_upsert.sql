WITH unchecked AS ${merged}
SELECT * FROM ${served}
